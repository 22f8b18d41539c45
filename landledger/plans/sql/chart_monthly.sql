-- Count and median per month of year with month names and a £ label rounded half to even.
WITH m AS (
    SELECT month(date_of_transfer)::INT AS month, count(*)::BIGINT AS count, median(price)::DOUBLE AS median_price
    FROM property_sales GROUP BY 1
)
SELECT month,
       CASE WHEN month BETWEEN 1 AND 12 THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] END AS month_name,
       count, median_price,
       CASE WHEN median_price IS NOT NULL THEN '£' || format('{:,}', round_even(median_price, 0)::BIGINT) END AS median_label
FROM m
