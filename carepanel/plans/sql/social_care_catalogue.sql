-- Social-care finance workbooks: title of the 'Title' sheet, year in the path, valid when a 'T1' sheet exists.
WITH sc AS (
    SELECT * FROM sheet_cells WHERE contains(path, 'social-care')
), p AS (
    SELECT path, bool_or(sheet = 'T1') AS valid FROM sc GROUP BY path
), t AS (
    SELECT path, arg_min(text, sheet_index * 1000000000 + row * 100000 + col) AS tt
    FROM sc WHERE sheet = 'Title' GROUP BY path
)
SELECT path, trim(regexp_replace(replace(tt, ':', ''), '\s+', ' ', 'g')) AS title,
       TRY_CAST(regexp_extract(path, '([0-9]{4})', 1) AS INTEGER) AS year, valid
FROM p LEFT JOIN t USING (path)
