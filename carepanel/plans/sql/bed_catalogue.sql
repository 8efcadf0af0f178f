-- Bed workbooks: number of 'Period:' labels, usable when exactly one has a value to its right.
WITH b AS (
    SELECT * FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Beds')
), p AS (
    SELECT DISTINCT path FROM b
), l AS (
    SELECT l.path, count(*) AS labels, max(r.text) AS right_text
    FROM b l LEFT JOIN b r ON r.path = l.path AND r.sheet = l.sheet AND r.row = l.row AND r.col = l.col + 1
    WHERE l.text = 'Period:'
    GROUP BY l.path
)
SELECT p.path,
       CASE WHEN coalesce(labels, 0) = 1 AND right_text IS NOT NULL THEN replace(right_text, '/', '') END AS period,
       CAST(coalesce(labels, 0) AS INTEGER) AS labels,
       coalesce(labels, 0) = 1 AND right_text IS NOT NULL AS valid
FROM p LEFT JOIN l USING (path)
