-- Leasehold share per label in ascending bar order.
WITH counts AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, count(*)::BIGINT AS total, count(*) FILTER (WHERE duration = 'L')::BIGINT AS leasehold_count
    FROM property_sales GROUP BY 1
), pct AS (
    SELECT *, round_even(leasehold_count::DOUBLE / total::DOUBLE * 100.0 * 10, 0) / 10 AS leasehold_pct FROM counts
)
SELECT row_number() OVER (ORDER BY leasehold_pct ASC NULLS FIRST, property_type_label ASC NULLS FIRST)::INT AS position,
       property_type_label, total, leasehold_count, leasehold_pct
FROM pct
