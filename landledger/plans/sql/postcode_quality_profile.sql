-- Rows per postcode quality class, each postcode taking the first class that fits.
SELECT CASE
         WHEN postcode IS NULL THEN 'missing'
         WHEN postcode = '' THEN 'empty'
         WHEN regexp_matches(postcode, '^[\s\v\pZ\x{85}]') THEN 'leading_space'
         WHEN regexp_matches(postcode, '[\s\v\pZ\x{85}]$') THEN 'trailing_space'
         WHEN NOT regexp_matches(postcode, '[\s\v\pZ\x{85}]') THEN 'no_space'
         WHEN regexp_matches(postcode, '\p{Ll}') THEN 'lower_case'
         WHEN NOT regexp_matches(postcode, '^[^\s\v\pZ\x{85}]+ [^\s\v\pZ\x{85}]+$') THEN 'odd_space'
         WHEN regexp_matches(postcode, '^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$') THEN 'well_formed'
         ELSE 'other' END AS defect,
       count(*)::BIGINT AS rows
FROM property_sales GROUP BY 1
