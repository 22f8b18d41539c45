-- The 18-column register: every sale with outward postcode and type label.
SELECT transaction_id, price, date_of_transfer, postcode, nullif(regexp_extract(postcode, '^([^\s\v\pZ\x{85}]+)', 1), '') AS postcode_area,
       property_type, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, new_build, duration, paon, saon, street,
       locality, town, district, county, ppd_category, record_status
FROM property_sales
