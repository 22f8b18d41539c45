-- The 20 lowest prices above 1,000, ties by transaction id.
WITH rows AS (SELECT *, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label FROM property_sales WHERE price > 1000),
ranked AS (SELECT row_number() OVER (ORDER BY price ASC, transaction_id ASC, date_of_transfer ASC NULLS FIRST, postcode ASC NULLS FIRST, property_type_label ASC NULLS FIRST, new_build ASC NULLS FIRST, duration ASC NULLS FIRST, town ASC NULLS FIRST, district ASC NULLS FIRST, county ASC NULLS FIRST)::INT AS rank, * FROM rows)
SELECT rank, price, date_of_transfer, postcode, property_type_label, new_build, duration, town, district, county FROM ranked WHERE rank <= 20
