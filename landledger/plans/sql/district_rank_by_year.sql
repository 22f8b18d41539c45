-- Districts ranked by unrounded mean price within each year, at least 15 sales that year.
WITH g AS (
    SELECT year(date_of_transfer)::INT AS year, district, count(*)::BIGINT AS count, avg(price) AS avg_price
    FROM property_sales WHERE date_of_transfer IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 15
)
SELECT year, district, count, avg_price,
       CASE WHEN avg_price IS NOT NULL THEN rank() OVER (PARTITION BY year ORDER BY avg_price DESC NULLS LAST) END::INT AS price_rank
FROM g
