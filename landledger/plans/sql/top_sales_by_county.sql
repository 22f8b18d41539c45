-- The three highest-priced sales in each county, ties by transaction id.
WITH r AS (
    SELECT county, row_number() OVER (PARTITION BY county ORDER BY price DESC, transaction_id ASC,
               date_of_transfer ASC NULLS FIRST, postcode ASC NULLS FIRST, district ASC NULLS FIRST)::INT AS rank,
           transaction_id, price, date_of_transfer, postcode, district
    FROM property_sales WHERE price IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3
