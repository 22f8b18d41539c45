-- The 15 most and 15 least expensive outward postcodes with at least 15 sales, stacked.
WITH rows AS (SELECT nullif(regexp_extract(postcode, '^([^\s\v\pZ\x{85}]+)', 1), '') AS postcode_area, price FROM property_sales), groups AS (
    SELECT postcode_area, count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM rows GROUP BY postcode_area HAVING count(*) >= 15
), most AS (
    SELECT row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, postcode_area ASC NULLS FIRST)::INT AS position, * FROM groups
), least AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, postcode_area ASC NULLS FIRST)::INT AS position, * FROM groups
)
SELECT 'most' AS side, position, postcode_area, count, avg_price FROM most WHERE position <= 15
UNION ALL
SELECT 'least' AS side, position, postcode_area, count, avg_price FROM least WHERE position <= 15
