-- The 10 least expensive county groups by rounded mean price, at least 30 sales.
WITH groups AS (
    SELECT county, count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM property_sales
    GROUP BY county
    HAVING count(*) >= 30
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, county ASC NULLS FIRST)::INT AS rank, county, count, avg_price
    FROM groups
)
SELECT rank, county, count, avg_price FROM ranked WHERE rank <= 10
