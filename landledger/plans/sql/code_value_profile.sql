-- Rows per raw value of each code column, with known codes marked.
WITH v AS (
    SELECT 'property_type' AS column_name, property_type AS value FROM property_sales
    UNION ALL SELECT 'new_build', new_build FROM property_sales
    UNION ALL SELECT 'duration', duration FROM property_sales
    UNION ALL SELECT 'ppd_category', ppd_category FROM property_sales
    UNION ALL SELECT 'record_status', record_status FROM property_sales
)
SELECT column_name, value, count(*)::BIGINT AS rows,
       coalesce(CASE column_name
         WHEN 'property_type' THEN value IN ('D', 'S', 'T', 'F', 'O')
         WHEN 'new_build' THEN value IN ('Y', 'N')
         WHEN 'duration' THEN value IN ('F', 'L')
         WHEN 'ppd_category' THEN value IN ('A', 'B')
         WHEN 'record_status' THEN value IN ('A', 'C', 'D') END, false) AS known
FROM v GROUP BY 1, 2
