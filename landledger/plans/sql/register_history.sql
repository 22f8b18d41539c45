-- Every version of each record; a period's last change ends the versions that hold and may start one.
WITH lines AS (
    SELECT file_id, line_no, CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS s
    FROM change_file_lines
), split AS (
    SELECT file_id, line_no, [CASE WHEN left(f, 1) = '"' THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
                              FOR f IN regexp_extract_all(',' || s, ',("(?:[^"]|"")*"|[^,"]*)', 1)] AS f
    FROM lines
    WHERE s <> '' AND s <> 'transaction_id' AND NOT starts_with(s, 'transaction_id,')
      AND regexp_full_match(s, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
), changes AS (
    SELECT period, f[1] AS transaction_id, f, row_number() OVER (
               PARTITION BY period, f[1] ORDER BY file_name DESC, line_no DESC, file_id) AS place
    FROM split JOIN change_files USING (file_id)
    WHERE len(f) = 16 AND regexp_full_match(f[2], '[0-9]{0,18}') AND length(f[5]) <= 1 AND length(f[6]) <= 1
      AND length(f[7]) <= 1 AND length(f[15]) <= 1 AND f[16] IN ('A', 'C', 'D')
      AND (f[3] = '' OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                         AND try_cast(f[3] || ':00' AS TIMESTAMP) IS NOT NULL))
), last_changes AS (
    SELECT period, transaction_id, f, lead(period) OVER (PARTITION BY transaction_id ORDER BY period) AS next_period
    FROM changes WHERE place = 1
), first_changes AS (
    SELECT transaction_id, min(period) AS period FROM last_changes GROUP BY transaction_id
)
SELECT NULL::VARCHAR AS valid_from, c.period AS valid_to, s.transaction_id, price, date_of_transfer, postcode, property_type,
       new_build, duration, paon, saon, street, locality, town, district, county, ppd_category, record_status
FROM property_sales s LEFT JOIN first_changes c USING (transaction_id)
UNION ALL
SELECT period, next_period, transaction_id, try_cast(nullif(f[2], '') AS BIGINT), try_cast(nullif(f[3], '') || ':00' AS TIMESTAMP),
       f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15], f[16]
FROM last_changes WHERE f[16] <> 'D'
