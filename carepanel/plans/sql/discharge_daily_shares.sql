-- Daily sitrep sheets to the share of patients no longer meeting the criteria to reside who remain in hospital.
WITH s AS (
    SELECT * FROM sheet_cells WHERE contains(path, '/nctr/') AND sheet = 'Table 2'
), a AS (
    SELECT path, min(row) AS top FROM s WHERE col = 5 GROUP BY path
), c AS (
    SELECT s.*, a.top FROM s JOIN a USING (path) WHERE s.row >= a.top
), rl AS (
    SELECT path, row, max(text) FILTER (WHERE col = 2) AS region, max(text) FILTER (WHERE col = 3) AS org,
           max(text) FILTER (WHERE col = 4) AS org_name
    FROM c GROUP BY 1, 2
), d AS (
    SELECT c.*,
           (SELECT coalesce(CAST(h.date AS VARCHAR), h.text) FROM c h
            WHERE h.path = c.path AND h.row = c.top AND h.col <= c.col ORDER BY h.col DESC LIMIT 1) AS date_text,
           (SELECT h.text FROM c h WHERE h.path = c.path AND h.row = c.top + 1 AND h.col = c.col) AS metric_text
    FROM c WHERE row > top + 1 AND col >= 5
), g AS (
    SELECT TRY_CAST(d.date_text AS DATE) AS date, rl.region, rl.org, rl.org_name,
           max(d.number) FILTER (WHERE metric_text =
               'Number of patients remaining in hospital who no longer meet the criteria to reside') AS numerator,
           max(d.number) FILTER (WHERE metric_text = 'Number of patients who no longer meet the criteria to reside')
               AS denominator
    FROM d JOIN rl USING (path, row)
    WHERE starts_with(rl.org, 'Q') AND metric_text IN (
        'Number of patients remaining in hospital who no longer meet the criteria to reside',
        'Number of patients who no longer meet the criteria to reside')
    GROUP BY 1, 2, 3, 4
)
SELECT date, region, org, org_name,
       'Proportion of patients who no longer meet the criteria to reside that remain in hospital' AS metric,
       numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS value
FROM g
