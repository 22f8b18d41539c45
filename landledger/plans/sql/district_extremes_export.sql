-- The 15 most and 15 least expensive districts with at least 15 sales, stacked.
WITH rows AS (SELECT district, price FROM property_sales), groups AS (
    SELECT district, count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM rows GROUP BY district HAVING count(*) >= 15
), most AS (
    SELECT row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, district ASC NULLS FIRST)::INT AS position, * FROM groups
), least AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, district ASC NULLS FIRST)::INT AS position, * FROM groups
)
SELECT 'most' AS side, position, district, count, avg_price FROM most WHERE position <= 15
UNION ALL
SELECT 'least' AS side, position, district, count, avg_price FROM least WHERE position <= 15
