-- Year-on-year median growth per outward postcode with at least 15 sales in both years.
WITH y AS (
    SELECT nullif(regexp_extract(postcode, '^([^\s\v\pZ\x{85}]+)', 1), '') AS postcode_area,
           year(date_of_transfer)::INT AS year, price
    FROM property_sales WHERE date_of_transfer IS NOT NULL
), g AS (
    SELECT postcode_area, year, count(*)::BIGINT AS sales, median(price)::DOUBLE AS median_price
    FROM y GROUP BY 1, 2 HAVING count(*) >= 15
)
SELECT a.postcode_area, a.year, a.sales, a.median_price, b.median_price AS previous_median,
       (a.median_price - b.median_price) / nullif(b.median_price, 0) * 100.0 AS growth_pct
FROM g a JOIN g b ON a.postcode_area IS NOT DISTINCT FROM b.postcode_area AND b.year = a.year - 1
