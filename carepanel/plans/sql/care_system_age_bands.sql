-- Share of each care system's population per ten-year age band and year, English small areas.
WITH a AS (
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
), li AS (
    SELECT DISTINCT lsoa11cd, code AS icb FROM lsoa_maps WHERE field = 'ICB22CDH'
), b AS (
    SELECT a.year, li.icb AS org,
           CASE WHEN a.age = '90+' THEN '90+'
                ELSE CAST(CAST(a.age AS INTEGER) // 10 * 10 AS VARCHAR) || '-' || CAST(CAST(a.age AS INTEGER) // 10 * 10 + 9 AS VARCHAR)
           END AS band,
           a.population
    FROM a JOIN li ON li.lsoa11cd = a.lsoa WHERE a.age <> 'All Ages' AND starts_with(a.lsoa, 'E01')
), g AS (
    SELECT year, org, band, CASE WHEN count(*) = count(population) THEN sum(population) END AS numerator
    FROM b GROUP BY 1, 2, 3
)
SELECT year, org, 'Proportion of population aged ' || band AS metric, CAST(numerator AS DOUBLE) AS numerator,
       CAST(sum(numerator) OVER (PARTITION BY year, org) AS DOUBLE) AS denominator,
       CASE WHEN sum(numerator) OVER (PARTITION BY year, org) <> 0
            THEN numerator / sum(numerator) OVER (PARTITION BY year, org) END AS value,
       'annual calendar' AS frequency
FROM g
