-- 60 equal-width bins over the kept prices; empty bins kept, the last bin closed.
WITH ordered AS (
    SELECT price, row_number() OVER (ORDER BY price) - 1 AS pos, count(*) OVER () AS n
    FROM property_sales WHERE price IS NOT NULL
), cap AS (
    SELECT max(price) AS cap FROM ordered WHERE pos = floor((n - 1) * 0.99 + 0.5)
), kept AS (
    SELECT price::DOUBLE AS x FROM property_sales, cap
    WHERE property_type IS NOT NULL AND property_type <> 'O' AND price <= cap.cap
), bounds AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM kept
), bins AS (
    SELECT range::INT AS bin, range * ((hi - lo) / 60.0::DOUBLE) + lo AS lower,
           CASE WHEN range = 59 THEN hi ELSE (range + 1) * ((hi - lo) / 60.0::DOUBLE) + lo END AS upper
    FROM range(60), bounds
)
SELECT b.bin, b.lower, b.upper,
       (SELECT count(*) FROM kept k WHERE k.x >= b.lower AND (k.x < b.upper OR (b.bin = 59 AND k.x <= b.upper)))::BIGINT AS count
FROM bins b
