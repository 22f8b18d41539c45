-- Rounded mean prices of new builds and existing stock per label, and the premium from the rounded means.
WITH means AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
           round_even(avg(price) FILTER (WHERE new_build = 'Y') * 100, 0) / 100 AS avg_price_new,
           round_even(avg(price) FILTER (WHERE new_build = 'N') * 100, 0) / 100 AS avg_price_old,
           count(*) FILTER (WHERE new_build = 'Y')::BIGINT AS new_build_count,
           count(*) FILTER (WHERE new_build = 'N')::BIGINT AS existing_count
    FROM property_sales
    GROUP BY 1
)
SELECT *, round_even((avg_price_new - avg_price_old) / nullif(avg_price_old, 0) * 100.0 * 10, 0) / 10 AS new_build_premium_pct
FROM means
