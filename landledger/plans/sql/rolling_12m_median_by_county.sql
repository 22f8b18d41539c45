-- Trailing twelve-month sales and exact median price per county, for months in which the county has a sale.
WITH d AS (
    SELECT county, year(date_of_transfer) * 12 + month(date_of_transfer) - 1 AS idx, price
    FROM property_sales WHERE date_of_transfer IS NOT NULL
), months AS (
    SELECT DISTINCT county, idx FROM d
)
SELECT m.county, (m.idx // 12)::INT AS year, (m.idx % 12 + 1)::INT AS month,
       count(*)::BIGINT AS window_sales, median(d.price)::DOUBLE AS window_median
FROM months m JOIN d ON d.county IS NOT DISTINCT FROM m.county AND d.idx BETWEEN m.idx - 11 AND m.idx
GROUP BY m.county, m.idx
