-- Bed workbooks to occupied over available beds per trust and bed category, with the sheet's own rate as value.
WITH c AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name FROM sheet_cells
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Beds') AND sheet = 'NHS Trust by Sector'
      AND row > 13 AND row NOT IN (16, 17) AND col > 1 AND col NOT IN (12, 18)
), rl AS (
    SELECT path, sheet, row,
           max(text) FILTER (WHERE col = 2) AS year_text, max(text) FILTER (WHERE col = 3) AS period,
           max(text) FILTER (WHERE col = 4) AS at_code, max(text) FILTER (WHERE col = 5) AS org,
           max(text) FILTER (WHERE col = 6) AS org_name
    FROM c GROUP BY 1, 2, 3
), d AS (
    SELECT c.*,
           (SELECT b.text FROM c b WHERE b.path = c.path AND b.sheet = c.sheet AND b.row = 14 AND b.col <= c.col
            ORDER BY b.col DESC LIMIT 1) AS block,
           (SELECT k.text FROM c k WHERE k.path = c.path AND k.sheet = c.sheet AND k.row = 15 AND k.col = c.col) AS category
    FROM c WHERE row >= 18 AND col >= 7
), k AS (
    SELECT CASE WHEN regexp_matches(rl.year_text, '^[0-9]{4}-[0-9]{2}$') THEN CAST(substr(rl.year_text, 1, 4) AS INTEGER)
                ELSE -999 END AS year,
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         CASE WHEN lower(trim(rl.period)) IN ('january','february','march','april','may','june','july',
                                   'august','september','october','november','december','jan','feb','mar','apr','jun',
                                   'jul','aug','sep','oct','nov','dec')
                              THEN substr(lower(trim(rl.period)), 1, 3) END) AS m,
           rl.at_code, rl.org, rl.org_name,
           'Bed availability - ' || CASE WHEN contains(d.name, '-Overnight-') THEN 'Overnight'
                                         WHEN contains(d.name, '-Day-') THEN 'Day' END || ' - ' || d.category AS metric,
           d.block, d.number
    FROM d JOIN rl USING (path, sheet, row)
)
SELECT year, CAST(CASE WHEN m IS NOT NULL THEN ((m - 4 + 12) % 12) // 3 + 1 END AS INTEGER) AS quarter,
       at_code, org, org_name, metric,
       max(number) FILTER (WHERE block = 'Occupied') AS numerator,
       max(number) FILTER (WHERE block = 'Available') AS denominator,
       max(number) FILTER (WHERE block NOT IN ('Occupied', 'Available')) AS value,
       'quarterly' AS frequency
FROM k GROUP BY 1, 2, 3, 4, 5, 6
