-- Sales per 20,000 bucket up to 1,200,000 for each property type label, Other included.
SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, (floor(price / 20000) * 20000)::BIGINT AS price_bucket, count(*)::BIGINT AS transactions
FROM property_sales WHERE price <= 1200000
GROUP BY 1, 2
