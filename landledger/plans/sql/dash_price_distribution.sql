-- Sales per 20,000 bucket up to 1,200,000, Other and null types excluded.
SELECT (floor(price / 20000) * 20000)::BIGINT AS price_bucket, count(*)::BIGINT AS transactions
FROM property_sales
WHERE property_type IS NOT NULL AND property_type <> 'O' AND price <= 1200000
GROUP BY 1
