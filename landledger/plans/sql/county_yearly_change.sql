-- Count and exact median per county and year, with the change from the county's previous year.
WITH y AS (
    SELECT county, year(date_of_transfer)::INT AS year, count(*)::BIGINT AS count, median(price)::DOUBLE AS median_price
    FROM property_sales WHERE date_of_transfer IS NOT NULL GROUP BY 1, 2
)
SELECT a.county, a.year, a.count, a.median_price,
       (a.median_price - b.median_price) / nullif(b.median_price, 0) * 100.0 AS median_change_pct
FROM y a LEFT JOIN y b ON a.county IS NOT DISTINCT FROM b.county AND b.year = a.year - 1
