-- Monthly sales per county with trend, season-free sales and the months in which their level breaks.
WITH counts AS (
    SELECT county, year(date_of_transfer) * 12 + month(date_of_transfer) - 1 AS idx, count(*) AS sales
    FROM property_sales WHERE date_of_transfer IS NOT NULL GROUP BY ALL
), months AS (
    SELECT m.county, m.idx, m.idx % 12 AS of_year, coalesce(c.sales, 0) AS sales
    FROM (SELECT county, unnest(range(min(idx), max(idx) + 1)) AS idx FROM counts GROUP BY county) m
    LEFT JOIN counts c ON m.county IS NOT DISTINCT FROM c.county AND m.idx = c.idx
), trends AS (
    SELECT *, (sum(sales) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
               + (lag(sales, 6) OVER w + lead(sales, 6) OVER w) / 2) / 12 AS trend
    FROM months WINDOW w AS (PARTITION BY county ORDER BY idx)
), usual AS (
    SELECT county, of_year, median(sales / trend) AS usual FROM trends WHERE trend > 0 GROUP BY ALL
), factors AS (
    SELECT county, of_year, usual / nullif(CASE WHEN count(*) OVER c = 12 THEN avg(usual) OVER c END, 0) AS factor
    FROM usual WINDOW c AS (PARTITION BY county)
), adjusted AS (
    SELECT t.*, t.sales / nullif(f.factor, 0) AS adjusted
    FROM trends t LEFT JOIN factors f ON t.county IS NOT DISTINCT FROM f.county AND t.of_year = f.of_year
), levels AS (
    SELECT *, CASE WHEN count(adjusted) OVER next_six = 6 THEN sum(adjusted) OVER next_six END AS a,
           CASE WHEN count(adjusted) OVER last_six = 6 THEN sum(adjusted) OVER last_six END AS b
    FROM adjusted
    WINDOW next_six AS (PARTITION BY county ORDER BY idx ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING),
           last_six AS (PARTITION BY county ORDER BY idx ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT county, (idx // 12)::INT AS year, (of_year + 1)::INT AS month, sales, trend, adjusted,
       coalesce(abs(a - b) > 0.1 * b + 3 * sqrt(a + b) AND abs(a - b) >= max(abs(a - b)) OVER (
           PARTITION BY county ORDER BY idx ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING), false) AS is_break
FROM levels
