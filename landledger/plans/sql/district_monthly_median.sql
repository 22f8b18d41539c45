-- Count and exact median price per district and calendar year-month.
SELECT district, year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month,
       count(*)::BIGINT AS count, median(price)::DOUBLE AS median_price
FROM property_sales WHERE date_of_transfer IS NOT NULL
GROUP BY 1, 2, 3
