-- Count, mean and median price for every county and property type label.
SELECT county, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, count(*)::BIGINT AS count,
       avg(price) AS avg_price, median(price)::DOUBLE AS median_price
FROM property_sales GROUP BY 1, 2
