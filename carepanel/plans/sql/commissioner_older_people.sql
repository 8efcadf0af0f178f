-- Share of people aged 65 and over per year and commissioner area, with its care system's health code.
WITH pop AS (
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
), area AS (
    SELECT DISTINCT lsoa11cd AS lsoa, code FROM lsoa_maps WHERE field = 'CCG21CD'
), s AS (
    SELECT year, code AS source_code,
           CASE WHEN bool_and(population IS NOT NULL OR age = 'All Ages') THEN sum(population) FILTER (age <> 'All Ages') END AS numerator,
           CASE WHEN bool_and(population IS NOT NULL OR age <> 'All Ages') THEN sum(population) FILTER (age = 'All Ages') END AS denominator
    FROM pop JOIN area USING (lsoa)
    WHERE starts_with(lsoa, 'E01') AND (age IN ('All Ages', '90+') OR TRY_CAST(age AS INTEGER) >= 65)
    GROUP BY 1, 2
), ccg AS (
    SELECT DISTINCT json_extract_string(properties, '$.ccg21cd') AS source_code,
           json_extract_string(properties, '$.stp21cdh') AS health
    FROM code_lookups WHERE source = 'ccg_2021_boundaries' AND json_extract_string(properties, '$.stp21cdh') IS NOT NULL
)
SELECT year, source_code, CASE WHEN starts_with(source_code, 'E') THEN coalesce(health, source_code) ELSE source_code END AS org,
       numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS value
FROM s LEFT JOIN ccg USING (source_code)
WHERE starts_with(source_code, 'E') OR starts_with(source_code, 'Q')
