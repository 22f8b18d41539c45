-- Count, mean and median price per property type code.
SELECT property_type,
       CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
       count(*)::BIGINT AS count,
       round_even(avg(price) * 100, 0) / 100 AS avg_price,
       median(price)::DOUBLE AS median_price
FROM property_sales
GROUP BY property_type
