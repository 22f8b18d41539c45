-- Leasehold count and exact percent, rounded half away from zero to 1 decimal, per label.
WITH counts AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, count(*)::BIGINT AS total, count(*) FILTER (WHERE duration = 'L')::BIGINT AS leasehold_count
    FROM property_sales GROUP BY 1
)
SELECT property_type_label, total, leasehold_count,
       floor((2000 * leasehold_count + total) / (2 * total)) / 10.0 AS leasehold_pct
FROM counts
