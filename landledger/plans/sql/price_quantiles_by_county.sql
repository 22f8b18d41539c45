-- Exact nearest-rank deciles and quartiles of price per county.
WITH ordered AS (
    SELECT county, price, row_number() OVER (PARTITION BY county ORDER BY price) - 1 AS pos,
           count(*) OVER (PARTITION BY county) AS n
    FROM property_sales WHERE price IS NOT NULL
), q AS (
    SELECT county,
           max(CASE WHEN pos = floor((n - 1) * 0.1 + 0.5) THEN price END) AS p10,
           max(CASE WHEN pos = floor((n - 1) * 0.25 + 0.5) THEN price END) AS p25,
           max(CASE WHEN pos = floor((n - 1) * 0.5 + 0.5) THEN price END) AS p50,
           max(CASE WHEN pos = floor((n - 1) * 0.75 + 0.5) THEN price END) AS p75,
           max(CASE WHEN pos = floor((n - 1) * 0.9 + 0.5) THEN price END) AS p90
    FROM ordered GROUP BY county
), c AS (
    SELECT county, count(price)::BIGINT AS n FROM property_sales GROUP BY county
)
SELECT c.county, c.n, q.p10, q.p25, q.p50, q.p75, q.p90
FROM c LEFT JOIN q ON c.county IS NOT DISTINCT FROM q.county
