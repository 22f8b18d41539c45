-- Transaction ids in more than one row, with distinct versions and price span.
WITH v AS (
    SELECT *, count(*) AS copies FROM property_sales GROUP BY ALL
)
SELECT transaction_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions,
       min(price) AS min_price, max(price) AS max_price
FROM v
GROUP BY transaction_id HAVING sum(copies) > 1
