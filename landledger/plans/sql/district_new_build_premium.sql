-- New-build versus existing-stock means and the unrounded premium per district.
WITH s AS (
    SELECT district, count(*) FILTER (WHERE new_build = 'Y')::BIGINT AS new_count, count(*) FILTER (WHERE new_build = 'N')::BIGINT AS existing_count,
           avg(price) FILTER (WHERE new_build = 'Y') AS mean_new, avg(price) FILTER (WHERE new_build = 'N') AS mean_existing
    FROM property_sales GROUP BY district
)
SELECT *, (mean_new - mean_existing) / nullif(mean_existing, 0) * 100.0 AS premium_pct FROM s
