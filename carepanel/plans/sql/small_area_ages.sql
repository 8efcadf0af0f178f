-- Population of each small area by age header from the 'Persons' sheets; a missing cell gives NULL.
WITH s AS (
    SELECT * FROM sheet_cells WHERE contains(path, '/population/') AND contains(sheet, 'Persons')
), h AS (
    SELECT path, sheet, col, text AS age FROM s
    WHERE row = 5 AND (text = 'All Ages' OR text = '90+' OR (regexp_matches(text, '^[0-9]{1,2}$') AND CAST(text AS INTEGER) < 90 AND text = CAST(CAST(text AS INTEGER) AS VARCHAR)))
), a AS (
    SELECT path, sheet, row, text AS lsoa FROM s
    WHERE row > 5 AND col = 1 AND (starts_with(text, 'E01') OR starts_with(text, 'W01'))
)
SELECT TRY_CAST(regexp_extract(a.path, '([0-9]{4})', 1) AS INTEGER) AS year, a.lsoa, h.age, v.number AS population
FROM a JOIN h USING (path, sheet)
LEFT JOIN s v ON v.path = a.path AND v.sheet = a.sheet AND v.row = a.row AND v.col = h.col
