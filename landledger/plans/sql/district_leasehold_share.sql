-- Leasehold count and unrounded share per district.
SELECT district, count(*)::BIGINT AS total, count(*) FILTER (WHERE duration = 'L')::BIGINT AS leasehold_count,
       count(*) FILTER (WHERE duration = 'L')::DOUBLE / count(*)::DOUBLE * 100.0 AS leasehold_pct
FROM property_sales GROUP BY district
