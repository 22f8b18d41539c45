-- The 15 least expensive district groups by rounded mean price, at least 15 sales.
WITH groups AS (
    SELECT district, count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM property_sales
    GROUP BY district
    HAVING count(*) >= 15
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, district ASC NULLS FIRST)::INT AS rank, district, count, avg_price
    FROM groups
)
SELECT rank, district, count, avg_price FROM ranked WHERE rank <= 15
