-- The quarter-wide COVID bed sheets as a long typed table, placeholders and missing cells as NULL.
WITH s AS (
    SELECT * FROM sheet_cells WHERE contains(path, '/covid/') AND sheet IN ('Occupied_Beds_Quarter', 'Covid_Beds_Quarter')
), h AS (
    SELECT path, sheet, col, text AS label FROM s WHERE row = 1
), rows_ AS (
    SELECT path, sheet, row,
           max(s.text) FILTER (WHERE h.label = 'NHS England Region') AS region,
           max(s.text) FILTER (WHERE h.label = 'Code') AS code,
           max(s.text) FILTER (WHERE h.label = 'Name') AS name
    FROM s LEFT JOIN h USING (path, sheet, col) WHERE s.row > 1 GROUP BY 1, 2, 3
)
SELECT r.path, r.sheet, r.row, r.region, r.code, r.name, h.label,
       CASE WHEN v.number IS NULL AND trim(v.text) IN ('N/A', '-', '') THEN NULL
            ELSE coalesce(v.number, TRY_CAST(trim(v.text) AS DOUBLE)) END AS value
FROM rows_ r JOIN h ON h.path = r.path AND h.sheet = r.sheet AND h.label NOT IN ('NHS England Region', 'Code', 'Name')
LEFT JOIN s v ON v.path = r.path AND v.sheet = r.sheet AND v.row = r.row AND v.col = h.col
