-- The 20 most expensive sales and the 20 cheapest above 1,000, stacked.
WITH rows AS (SELECT *, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label FROM property_sales),
most AS (SELECT row_number() OVER (ORDER BY price DESC NULLS FIRST, transaction_id ASC, date_of_transfer ASC NULLS FIRST, postcode ASC NULLS FIRST, property_type_label ASC NULLS FIRST, new_build ASC NULLS FIRST, duration ASC NULLS FIRST, town ASC NULLS FIRST, district ASC NULLS FIRST, county ASC NULLS FIRST)::INT AS position, * FROM rows),
cheapest AS (SELECT row_number() OVER (ORDER BY price ASC, transaction_id ASC, date_of_transfer ASC NULLS FIRST, postcode ASC NULLS FIRST, property_type_label ASC NULLS FIRST, new_build ASC NULLS FIRST, duration ASC NULLS FIRST, town ASC NULLS FIRST, district ASC NULLS FIRST, county ASC NULLS FIRST)::INT AS position, * FROM rows WHERE price > 1000)
SELECT 'most' AS side, position, price, date_of_transfer, postcode, property_type_label, new_build, duration, town, district, county FROM most WHERE position <= 20
UNION ALL
SELECT 'cheapest' AS side, position, price, date_of_transfer, postcode, property_type_label, new_build, duration, town, district, county FROM cheapest WHERE position <= 20
