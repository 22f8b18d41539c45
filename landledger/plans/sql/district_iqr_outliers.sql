-- Per-district nearest-rank quartiles and the count and share of sales outside the Tukey fences.
WITH ordered AS (
    SELECT district, price, row_number() OVER (PARTITION BY district ORDER BY price) - 1 AS pos,
           count(*) OVER (PARTITION BY district) AS n
    FROM property_sales WHERE price IS NOT NULL
), fences AS (
    SELECT district,
           max(CASE WHEN pos = floor((n - 1) * 0.25 + 0.5) THEN price END) AS q1,
           max(CASE WHEN pos = floor((n - 1) * 0.75 + 0.5) THEN price END) AS q3
    FROM ordered GROUP BY district
)
SELECT s.district, any_value(f.q1)::BIGINT AS q1, any_value(f.q3)::BIGINT AS q3, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE s.price < f.q1 - 1.5::DOUBLE * (f.q3 - f.q1) OR s.price > f.q3 + 1.5::DOUBLE * (f.q3 - f.q1))::BIGINT AS outlier_count,
       count(*) FILTER (WHERE s.price < f.q1 - 1.5::DOUBLE * (f.q3 - f.q1) OR s.price > f.q3 + 1.5::DOUBLE * (f.q3 - f.q1))::DOUBLE / count(*)::DOUBLE * 100.0 AS outlier_pct
FROM property_sales s LEFT JOIN fences f ON s.district IS NOT DISTINCT FROM f.district
GROUP BY s.district
