-- The 99th-percentile cap and the unrounded mean and median of the kept prices.
WITH ordered AS (
    SELECT price, row_number() OVER (ORDER BY price) - 1 AS pos, count(*) OVER () AS n
    FROM property_sales WHERE price IS NOT NULL
), cap AS (
    SELECT max(price) AS cap FROM ordered WHERE pos = floor((n - 1) * 0.99 + 0.5)
), kept AS (
    SELECT price FROM property_sales, cap
    WHERE property_type IS NOT NULL AND property_type <> 'O' AND price <= cap.cap
)
SELECT (SELECT cap FROM cap)::BIGINT AS cap, count(*)::BIGINT AS kept_rows, avg(price) AS mean, median(price)::DOUBLE AS median
FROM kept
