-- Count and rounded mean price per raw tenure code.
SELECT duration, count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
FROM property_sales
GROUP BY duration
