-- 62-day sheets to the monthly share treated within the standard per provider and sheet.
WITH c AS (
    SELECT * FROM sheet_cells WHERE contains(path, '/cancer/') AND starts_with(sheet, '62') AND row > 3
), rl AS (
    SELECT path, sheet, row, max(text) FILTER (WHERE col = 1) AS org, max(text) FILTER (WHERE col = 2) AS org_name
    FROM c GROUP BY 1, 2, 3
), periods AS (
    SELECT path, sheet, col,
           coalesce(date, TRY_CAST(trim(text) AS DATE), TRY_CAST(try_strptime(trim(text), '%B %Y') AS DATE)) AS pdate
    FROM c WHERE row = 4
), d AS (
    SELECT c.*,
           (SELECT p.pdate FROM periods p WHERE p.path = c.path AND p.sheet = c.sheet AND p.col <= c.col
            ORDER BY p.col DESC LIMIT 1) AS pdate,
           (SELECT h.text FROM c h WHERE h.path = c.path AND h.sheet = c.sheet AND h.row = 5 AND h.col = c.col) AS type
    FROM c WHERE row > 5 AND col > 2
), g AS (
    SELECT CAST(year(pdate) AS INTEGER) AS year, CAST(month(pdate) AS INTEGER) AS month, rl.org, rl.org_name, d.sheet,
           max(number) FILTER (WHERE type = 'Within Standard') AS numerator,
           max(number) FILTER (WHERE type = 'Total Treated') AS denominator
    FROM d JOIN rl USING (path, sheet, row)
    WHERE type IN ('Within Standard', 'Total Treated')
    GROUP BY 1, 2, 3, 4, 5
)
SELECT year, month, org, org_name, sheet || ' (proportion within standard)' AS metric, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'monthly' AS frequency
FROM g
