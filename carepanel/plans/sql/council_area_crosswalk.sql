-- Yearly small-area to upper-tier council map with population and care system, repeats kept.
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
), r AS (
    WITH o AS (
        SELECT from_json(dimensions, '[{"dimension_id":"VARCHAR","option":"VARCHAR","option_id":"VARCHAR"}]')[1].option_id
                   AS lsoa21cd, observation
        FROM census_observations
    ), c AS (
        SELECT lsoa21cd, sum(observation) AS population FROM o WHERE starts_with(lsoa21cd, 'E') GROUP BY 1
    ), e AS (
        SELECT DISTINCT lsoa11cd, lsoa21cd FROM lsoa_editions
    ), n AS (
        SELECT lsoa21cd, count(*) AS k FROM e GROUP BY 1
    )
    SELECT 2021 AS year, e.lsoa11cd, sum(c.population / n.k) AS population
    FROM e JOIN n USING (lsoa21cd) JOIN c USING (lsoa21cd)
    GROUP BY e.lsoa11cd
), maps AS (
    SELECT  TRY_CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year, lsoa11cd,
           code AS utla_code
    FROM lsoa_maps WHERE starts_with(field, 'UTLA')
), pops AS (
    SELECT year, lsoa11cd, max(population) AS population FROM (
        SELECT year, lsoa AS lsoa11cd, population FROM a WHERE age = 'All Ages' AND year <> 2021
        UNION ALL SELECT year, lsoa11cd, population FROM r
    ) GROUP BY 1, 2
), li AS (
    SELECT lsoa11cd, min(code) AS icb_code FROM lsoa_maps WHERE field = 'ICB22CDH' GROUP BY 1
)
SELECT maps.year, maps.lsoa11cd, maps.utla_code, CAST(pops.population AS DOUBLE) AS population, li.icb_code
FROM maps LEFT JOIN pops ON pops.year = maps.year AND pops.lsoa11cd = maps.lsoa11cd LEFT JOIN li ON li.lsoa11cd = maps.lsoa11cd
