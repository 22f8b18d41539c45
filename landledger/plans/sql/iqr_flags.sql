-- Every sale with its label's nearest-rank quartiles, Tukey fences and outlier flag.
WITH labelled AS (SELECT transaction_id, price, CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type END AS property_type_label FROM property_sales),
ordered AS (
    SELECT property_type_label, price,
           row_number() OVER (PARTITION BY property_type_label ORDER BY price) - 1 AS pos,
           count(*) OVER (PARTITION BY property_type_label) AS n
    FROM labelled WHERE price IS NOT NULL
), fences AS (
    SELECT property_type_label,
           max(CASE WHEN pos = floor((n - 1) * 0.25 + 0.5) THEN price END) AS q1,
           max(CASE WHEN pos = floor((n - 1) * 0.75 + 0.5) THEN price END) AS q3
    FROM ordered GROUP BY property_type_label
)
SELECT l.transaction_id, l.price, l.property_type_label,
       f.q1::DOUBLE AS q1, f.q3::DOUBLE AS q3, (f.q3 - f.q1)::DOUBLE AS iqr,
       f.q1 - 1.5::DOUBLE * (f.q3 - f.q1) AS lower,
       f.q3 + 1.5::DOUBLE * (f.q3 - f.q1) AS upper,
       CASE WHEN l.price IS NULL OR f.q1 IS NULL THEN NULL
            ELSE l.price < f.q1 - 1.5::DOUBLE * (f.q3 - f.q1) OR l.price > f.q3 + 1.5::DOUBLE * (f.q3 - f.q1) END AS is_outlier
FROM labelled l LEFT JOIN fences f ON l.property_type_label IS NOT DISTINCT FROM f.property_type_label
