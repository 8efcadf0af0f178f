-- Financial-year sums of four-hour breaches and attendances per care system and department type.
WITH t AS (
    WITH ae AS (
        SELECT * FROM sheet_cells WHERE contains(path, '/ae/') AND sheet IN ('System Level Data', 'STP Level Data')
    ), pick AS (
        SELECT path, CASE WHEN bool_or(sheet = 'System Level Data') THEN 'System Level Data' ELSE 'STP Level Data' END AS sheet
        FROM ae GROUP BY path
    ), s AS (
        SELECT ae.* FROM ae JOIN pick USING (path, sheet)
    ), per AS (
        SELECT l.path, arg_min(r.text, l.row * 100000 + l.col) AS ptext
        FROM s l LEFT JOIN s r ON r.path = l.path AND r.row = l.row AND r.col = l.col + 1
        WHERE l.text = 'Period:' GROUP BY l.path
    ), c AS (
        SELECT * FROM s WHERE row > 14 AND col >= 2
    ), rl AS (
        SELECT path, row, max(text) FILTER (WHERE col = 2) AS org, max(text) FILTER (WHERE col = 3) AS org_name
        FROM c GROUP BY 1, 2
    ), d AS (
        SELECT c.*,
               (SELECT h.text FROM c h WHERE h.path = c.path AND h.row = 15 AND h.col <= c.col ORDER BY h.col DESC LIMIT 1)
                   AS category,
               (SELECT h.text FROM c h WHERE h.path = c.path AND h.row = 16 AND h.col = c.col) AS dept_raw
        FROM c WHERE row > 16 AND col > 3
    ), v AS (
        SELECT d.path, rl.org, rl.org_name, d.category,
               CASE WHEN d.dept_raw = 'Total Attendances > 4 hours' THEN 'Total attendances' ELSE d.dept_raw END AS metric,
               CASE WHEN d.number IS NULL AND trim(d.text) IN ('N/A', '-', '') THEN NULL
                    ELSE coalesce(d.number, TRY_CAST(trim(d.text) AS DOUBLE)) END AS value
        FROM d JOIN rl USING (path, row)
    ), dated AS (
        SELECT v.*, strptime(trim(per.ptext), '%B %Y') AS ts FROM v LEFT JOIN per USING (path)
        WHERE regexp_matches(metric, '^Type [123] Departments - ') OR metric = 'Total attendances'
    ), g AS (
        SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, org, org_name, metric,
               max(value) FILTER (WHERE category IN (
                   'A&E attendances > 4 hours from arrival to admission, transfer or discharge',
                   'A&E attendances greater than 4 hours from arrival to admission, transfer or discharge')) AS numerator,
               max(value) FILTER (WHERE category = 'A&E attendances') AS denominator
        FROM dated GROUP BY 1, 2, 3, 4, 5
    )
    SELECT year, month, org, org_name, metric, numerator, denominator,
           CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'monthly' AS frequency
    FROM g
), y AS (
    SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, org, metric,
           CAST(coalesce(sum(numerator), 0) AS DOUBLE) AS numerator, CAST(coalesce(sum(denominator), 0) AS DOUBLE) AS denominator
    FROM t GROUP BY 1, 2, 3
)
SELECT year, org, metric, numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'annual financial' AS frequency FROM y
