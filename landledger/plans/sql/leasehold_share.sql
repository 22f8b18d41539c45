-- Leasehold count and percent (half to even, 1 decimal) per property type label.
WITH counts AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
           count(*)::BIGINT AS total,
           count(*) FILTER (WHERE duration = 'L')::BIGINT AS leasehold_count
    FROM property_sales
    GROUP BY 1
)
SELECT property_type_label, total, leasehold_count,
       round_even(leasehold_count::DOUBLE / total::DOUBLE * 100.0 * 10, 0) / 10 AS leasehold_pct
FROM counts
