-- The 15 least expensive districts by whole-pound mean, Other removed before the 15-sale minimum.
WITH groups AS (
    SELECT district, CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
    FROM property_sales
    WHERE property_type IS NOT NULL AND property_type <> 'O'
    GROUP BY district
    HAVING count(*) >= 15
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS LAST, district ASC NULLS FIRST)::INT AS rank, district, avg_price
    FROM groups
)
SELECT rank, district, avg_price FROM ranked WHERE rank <= 15
