-- Most and least expensive district panels (15 each, at least 15 sales) in bar order.
WITH groups AS (
    SELECT district, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM property_sales GROUP BY district HAVING count(*) >= 15
), most AS (
    SELECT * FROM groups ORDER BY avg_price DESC NULLS FIRST, district ASC NULLS FIRST LIMIT 15
), least AS (
    SELECT * FROM groups ORDER BY avg_price ASC NULLS FIRST, district ASC NULLS FIRST LIMIT 15
)
SELECT 'most' AS panel, row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, district ASC NULLS FIRST)::INT AS position, district, avg_price FROM most
UNION ALL
SELECT 'least' AS panel, row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, district ASC NULLS FIRST)::INT AS position, district, avg_price FROM least
