-- Sales and new-build sales per calendar year-month and property type label.
SELECT year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
       count(*)::BIGINT AS count, count(*) FILTER (WHERE new_build = 'Y')::BIGINT AS new_build_count
FROM property_sales WHERE date_of_transfer IS NOT NULL
GROUP BY 1, 2, 3
