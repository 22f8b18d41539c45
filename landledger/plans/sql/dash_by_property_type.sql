-- Count and whole-pound mean price (halves away from zero) per property type label.
SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
       count(*)::BIGINT AS count,
       CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
FROM property_sales
GROUP BY 1
