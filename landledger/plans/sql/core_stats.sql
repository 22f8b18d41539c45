-- Whole-register count, date range and price statistics.
SELECT count(*)::BIGINT AS total_transactions,
       min(date_of_transfer) AS date_min,
       max(date_of_transfer) AS date_max,
       min(price) AS price_min,
       max(price) AS price_max,
       round_even(avg(price) * 100, 0) / 100 AS price_mean,
       median(price)::DOUBLE AS price_median,
       round_even(stddev_samp(price) * 100, 0) / 100 AS price_std
FROM property_sales
