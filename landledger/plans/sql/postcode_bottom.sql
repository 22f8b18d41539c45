-- The 15 least expensive outward postcodes by rounded mean price, at least 15 sales.
WITH areas AS (
    SELECT nullif(regexp_extract(postcode, '^([^\s\v\pZ\x{85}]+)', 1), '') AS postcode_area, price FROM property_sales
), groups AS (
    SELECT postcode_area, count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM areas
    GROUP BY postcode_area
    HAVING count(*) >= 15
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, postcode_area ASC NULLS FIRST)::INT AS rank,
           postcode_area, count, avg_price
    FROM groups
)
SELECT rank, postcode_area, count, avg_price FROM ranked WHERE rank <= 15
