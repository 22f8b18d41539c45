-- Whole-pound means of new and existing homes and the premium from the exact means.
WITH sums AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
           sum(price) FILTER (WHERE new_build = 'Y')::HUGEINT AS s_new,
           count(price) FILTER (WHERE new_build = 'Y')::HUGEINT AS n_new,
           sum(price) FILTER (WHERE new_build = 'N')::HUGEINT AS s_old,
           count(price) FILTER (WHERE new_build = 'N')::HUGEINT AS n_old
    FROM property_sales GROUP BY 1
), parts AS (
    SELECT *, 1000 * (s_new * n_old - s_old * n_new) AS num, n_new * s_old AS den FROM sums
)
SELECT property_type_label,
       CASE WHEN n_new > 0 THEN (sign(s_new) * ((2 * abs(s_new) + n_new) // (2 * n_new)))::BIGINT END AS avg_new,
       CASE WHEN n_old > 0 THEN (sign(s_old) * ((2 * abs(s_old) + n_old) // (2 * n_old)))::BIGINT END AS avg_existing,
       CASE WHEN n_new > 0 AND n_old > 0 AND s_old <> 0
            THEN (sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))))::DOUBLE / 10.0 END AS premium_pct
FROM parts
