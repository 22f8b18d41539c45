-- Count, rounded mean and median per month of year, with changes from the previous listed month.
WITH months AS (
    SELECT month(date_of_transfer)::INT AS month,
           count(*)::BIGINT AS count,
           round_even(avg(price) * 100, 0) / 100 AS avg_price,
           median(price)::DOUBLE AS median_price
    FROM property_sales
    GROUP BY 1
), prev AS (
    SELECT *, lag(avg_price) OVER w AS prev_avg, lag(median_price) OVER w AS prev_median
    FROM months
    WINDOW w AS (ORDER BY month ASC NULLS FIRST)
)
SELECT month, count, avg_price, median_price,
       round_even((avg_price - prev_avg) / nullif(prev_avg, 0) * 100.0 * 100, 0) / 100 AS avg_price_mom_pct_change,
       round_even((median_price - prev_median) / nullif(prev_median, 0) * 100.0 * 100, 0) / 100 AS median_price_mom_pct_change
FROM prev
