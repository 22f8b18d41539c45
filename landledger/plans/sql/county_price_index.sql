-- Monthly median-price index per county against its first month with a median.
WITH m AS (
    SELECT county, year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month,
           count(*)::BIGINT AS sales, median(price)::DOUBLE AS median_price
    FROM property_sales WHERE date_of_transfer IS NOT NULL GROUP BY 1, 2, 3
), base AS (
    SELECT county, median_price AS base FROM m WHERE median_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY county ORDER BY year, month) = 1
)
SELECT m.county, m.year, m.month, m.sales, m.median_price,
       m.median_price / nullif(b.base, 0) * 100.0 AS price_index
FROM m LEFT JOIN base b ON m.county IS NOT DISTINCT FROM b.county
