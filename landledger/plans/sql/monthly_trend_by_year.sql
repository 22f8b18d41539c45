-- Count, mean and median per calendar year-month, with the median's change from the preceding calendar month.
WITH m AS (
    SELECT year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month,
           count(*)::BIGINT AS count, avg(price) AS avg_price, median(price)::DOUBLE AS median_price
    FROM property_sales WHERE date_of_transfer IS NOT NULL GROUP BY 1, 2
)
SELECT a.year, a.month, a.count, a.avg_price, a.median_price,
       (a.median_price - b.median_price) / nullif(b.median_price, 0) * 100.0 AS median_change_pct
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
