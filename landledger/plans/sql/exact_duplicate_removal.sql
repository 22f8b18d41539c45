-- One row per distinct sale record.
SELECT DISTINCT * FROM property_sales
