-- Count and whole-pound mean price per raw tenure code, named Freehold or Leasehold.
SELECT CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE duration END AS tenure,
       count(*)::BIGINT AS count,
       CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
FROM property_sales
GROUP BY duration
