-- Count and rounded mean per raw tenure code, labelled Freehold for F and Leasehold otherwise.
SELECT duration, CASE WHEN duration = 'F' THEN 'Freehold' ELSE 'Leasehold' END AS tenure_label,
       count(*)::BIGINT AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
FROM property_sales GROUP BY duration
