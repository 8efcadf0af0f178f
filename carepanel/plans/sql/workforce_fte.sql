-- Workforce sheet 4 to full-time equivalents per organisation, month and staff group.
WITH s AS (
    SELECT * FROM sheet_cells WHERE contains(path, '/workforce/') AND sheet_index = 4
), hdr AS (
    SELECT path, arg_min(row, row * 100000 + col) AS h, arg_min(col, row * 100000 + col) AS total_col
    FROM s WHERE text = 'Total' GROUP BY path
), per AS (
    SELECT path, arg_min(trim(text), row * 100000 + col) AS ptext FROM s
    WHERE regexp_matches(trim(text), '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4} monthly data$')
    GROUP BY path
), codecol AS (
    SELECT s.path, min(s.col) AS code_col FROM s JOIN hdr USING (path)
    WHERE s.row = hdr.h AND s.col >= hdr.total_col - 1 AND s.text = 'Organisation code' GROUP BY s.path
), groups AS (
    SELECT s.path, s.col, s.text AS staff_group FROM s JOIN hdr USING (path) WHERE s.row = hdr.h AND s.col >= hdr.total_col
), orgs AS (
    SELECT s.path, s.row, s.text AS org FROM s JOIN hdr USING (path) JOIN codecol USING (path)
    WHERE s.row > hdr.h AND s.col = codecol.code_col AND s.text <> 'Organisation code'
)
SELECT CAST(regexp_extract(per.ptext, '([0-9]{4})', 1) AS INTEGER) AS year,
       CAST(month(strptime(regexp_extract(per.ptext, '^([A-Za-z]+ [0-9]{4})', 1), '%B %Y')) AS INTEGER) AS month,
       orgs.org, groups.staff_group,
       coalesce(s.number, TRY_CAST(trim(s.text) AS DOUBLE)) AS fte
FROM s JOIN orgs USING (path, row) JOIN groups USING (path, col) JOIN per USING (path)
