-- Mean price per property type in ascending bar order, with an n=count label.
WITH g AS (
    SELECT property_type, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, count(*)::BIGINT AS count,
           round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM property_sales GROUP BY property_type
)
SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, property_type ASC NULLS FIRST)::INT AS position,
       property_type, property_type_label, count, avg_price, 'n=' || format('{:,}', count) AS count_label
FROM g
