-- Rows in the result of each of the eight dashboard questions.
SELECT 'by-property-type' AS question_id, (SELECT count(*) FROM (
-- Count and whole-pound mean price (halves away from zero) per property type label.
SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
       count(*)::BIGINT AS count,
       CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
FROM property_sales
GROUP BY 1
))::BIGINT AS row_count
UNION ALL
SELECT 'price-distribution' AS question_id, (SELECT count(*) FROM (
-- Sales per 20,000 bucket up to 1,200,000, Other and null types excluded.
SELECT (floor(price / 20000) * 20000)::BIGINT AS price_bucket, count(*)::BIGINT AS transactions
FROM property_sales
WHERE property_type IS NOT NULL AND property_type <> 'O' AND price <= 1200000
GROUP BY 1
))::BIGINT AS row_count
UNION ALL
SELECT 'monthly-trend' AS question_id, (SELECT count(*) FROM (
-- Sales and interpolated median price per month of year.
SELECT month(date_of_transfer)::INT AS month, count(*)::BIGINT AS transactions, median(price)::DOUBLE AS median_price
FROM property_sales
GROUP BY 1
))::BIGINT AS row_count
UNION ALL
SELECT 'district-most-expensive' AS question_id, (SELECT count(*) FROM (
-- The 15 most expensive districts by whole-pound mean, Other removed before the 15-sale minimum.
WITH groups AS (
    SELECT district, CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
    FROM property_sales
    WHERE property_type IS NOT NULL AND property_type <> 'O'
    GROUP BY district
    HAVING count(*) >= 15
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, district ASC NULLS FIRST)::INT AS rank, district, avg_price
    FROM groups
)
SELECT rank, district, avg_price FROM ranked WHERE rank <= 15
))::BIGINT AS row_count
UNION ALL
SELECT 'district-least-expensive' AS question_id, (SELECT count(*) FROM (
-- The 15 least expensive districts by whole-pound mean, Other removed before the 15-sale minimum.
WITH groups AS (
    SELECT district, CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
    FROM property_sales
    WHERE property_type IS NOT NULL AND property_type <> 'O'
    GROUP BY district
    HAVING count(*) >= 15
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price ASC NULLS LAST, district ASC NULLS FIRST)::INT AS rank, district, avg_price
    FROM groups
)
SELECT rank, district, avg_price FROM ranked WHERE rank <= 15
))::BIGINT AS row_count
UNION ALL
SELECT 'freehold-leasehold' AS question_id, (SELECT count(*) FROM (
-- Count and whole-pound mean price per raw tenure code, named Freehold or Leasehold.
SELECT CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE duration END AS tenure,
       count(*)::BIGINT AS count,
       CASE WHEN count(price) > 0 THEN (sign(sum(price)) * floor((2 * abs(sum(price)) + count(price)) / (2 * count(price))))::BIGINT END AS avg_price
FROM property_sales
GROUP BY duration
))::BIGINT AS row_count
UNION ALL
SELECT 'leasehold-share' AS question_id, (SELECT count(*) FROM (
-- Leasehold count and exact percent, rounded half away from zero to 1 decimal, per label.
WITH counts AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label, count(*)::BIGINT AS total, count(*) FILTER (WHERE duration = 'L')::BIGINT AS leasehold_count
    FROM property_sales GROUP BY 1
)
SELECT property_type_label, total, leasehold_count,
       floor((2000 * leasehold_count + total) / (2 * total)) / 10.0 AS leasehold_pct
FROM counts
))::BIGINT AS row_count
UNION ALL
SELECT 'new-build-premium' AS question_id, (SELECT count(*) FROM (
-- Whole-pound means of new and existing homes and the premium from the exact means.
WITH sums AS (
    SELECT CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label,
           sum(price) FILTER (WHERE new_build = 'Y')::HUGEINT AS s_new,
           count(price) FILTER (WHERE new_build = 'Y')::HUGEINT AS n_new,
           sum(price) FILTER (WHERE new_build = 'N')::HUGEINT AS s_old,
           count(price) FILTER (WHERE new_build = 'N')::HUGEINT AS n_old
    FROM property_sales GROUP BY 1
), parts AS (
    SELECT *, 1000 * (s_new * n_old - s_old * n_new) AS num, n_new * s_old AS den FROM sums
)
SELECT property_type_label,
       CASE WHEN n_new > 0 THEN (sign(s_new) * ((2 * abs(s_new) + n_new) // (2 * n_new)))::BIGINT END AS avg_new,
       CASE WHEN n_old > 0 THEN (sign(s_old) * ((2 * abs(s_old) + n_old) // (2 * n_old)))::BIGINT END AS avg_existing,
       CASE WHEN n_new > 0 AND n_old > 0 AND s_old <> 0
            THEN (sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))))::DOUBLE / 10.0 END AS premium_pct
FROM parts
))::BIGINT AS row_count
