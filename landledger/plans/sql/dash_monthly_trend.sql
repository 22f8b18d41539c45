-- Sales and interpolated median price per month of year.
SELECT month(date_of_transfer)::INT AS month, count(*)::BIGINT AS transactions, median(price)::DOUBLE AS median_price
FROM property_sales
GROUP BY 1
