-- New-build premium per label in ascending order, classed premium (>= 0) or discount.
WITH means AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
           round_even(avg(price) FILTER (WHERE new_build = 'Y') * 100, 0) / 100 AS avg_new,
           round_even(avg(price) FILTER (WHERE new_build = 'N') * 100, 0) / 100 AS avg_old
    FROM property_sales GROUP BY 1
), p AS (
    SELECT property_type_label, round_even((avg_new - avg_old) / nullif(avg_old, 0) * 100.0 * 10, 0) / 10 AS new_build_premium_pct FROM means
)
SELECT row_number() OVER (ORDER BY new_build_premium_pct ASC NULLS FIRST, property_type_label ASC NULLS FIRST)::INT AS position,
       property_type_label, new_build_premium_pct, new_build_premium_pct >= 0 AS is_premium
FROM p
