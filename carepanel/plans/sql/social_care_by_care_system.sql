-- Council social-care measures apportioned to care systems by population weight.
WITH t AS (
    WITH sc AS (
        SELECT * FROM sheet_cells WHERE contains(path, 'social-care')
    ), valid AS (
        SELECT path, TRY_CAST(regexp_extract(path, '([0-9]{4})', 1) AS INTEGER) AS year FROM sc
        GROUP BY path HAVING bool_or(sheet = 'T1')
    ), t1 AS (
        SELECT sc.*, valid.year FROM sc JOIN valid USING (path) WHERE sheet = 'T1'
    ), hdr AS (
        SELECT path, min(row) AS h FROM t1 WHERE text IN ('Geography code', 'Local Authority code and description') GROUP BY path
    ), c AS (
        SELECT t1.*, hdr.h FROM t1 JOIN hdr USING (path) WHERE row >= h
    ), rl AS (
        SELECT path, row, max(text) FILTER (WHERE col = 1) AS org_code, max(text) FILTER (WHERE col = 4) AS region
        FROM c GROUP BY 1, 2
    ), d AS (
        SELECT c.path, c.year, c.number,
               coalesce(nullif(trim(rl.org_code), ''), rl.region) AS org,
               (SELECT x.text FROM c x WHERE x.path = c.path AND x.row = c.h AND x.col <= c.col ORDER BY x.col DESC LIMIT 1)
                   AS measure,
               (SELECT x.text FROM c x WHERE x.path = c.path AND x.row = c.h + 1 AND x.col = c.col) AS age_band
        FROM c JOIN rl USING (path, row) WHERE c.row > c.h + 1 AND c.col > 5
    ), g AS (
        SELECT year, org, age_band,
               CASE WHEN count(*) FILTER (WHERE measure = 'Gross Total Expenditure') > 0
                     AND count(*) FILTER (WHERE measure = 'Gross Total Expenditure' AND number IS NULL) = 0
                    THEN sum(number) FILTER (WHERE measure = 'Gross Total Expenditure') END AS numerator,
               CASE WHEN count(*) FILTER (WHERE measure = 'Long Term Support during the year') > 0
                     AND count(*) FILTER (WHERE measure = 'Long Term Support during the year' AND number IS NULL) = 0
                    THEN sum(number) FILTER (WHERE measure = 'Long Term Support during the year') END AS denominator
        FROM d
        WHERE starts_with(org, 'E') AND NOT starts_with(org, 'E92') AND NOT starts_with(org, 'E12')
          AND measure IN ('Gross Total Expenditure', 'Long Term Support during the year')
        GROUP BY 1, 2, 3
    )
    SELECT year, org, 'Gross expenditure per long-term client - ' || age_band AS metric,
           CAST(numerator AS DOUBLE) AS numerator, CAST(denominator AS DOUBLE) AS denominator,
           CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'annual financial' AS frequency
    FROM g
), xw AS (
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
), rows_ AS (
    SELECT DISTINCT * FROM xw WHERE population IS NOT NULL AND icb_code IS NOT NULL
), weights AS (
    SELECT year, utla_code AS area, icb_code,
           CASE WHEN sum(sum(population)) OVER (PARTITION BY year, utla_code) <> 0
                THEN sum(population) / sum(sum(population)) OVER (PARTITION BY year, utla_code) END AS weight
    FROM rows_ GROUP BY 1, 2, 3
), k AS (
    SELECT t.*, least(t.year, (SELECT max(year) FROM weights)) AS wyear FROM t
), g AS (
    SELECT k.year, w.icb_code AS org, k.metric, sum(k.numerator * w.weight) AS numerator,
           sum(k.denominator * w.weight) AS denominator
    FROM k JOIN weights w ON w.year = k.wyear AND w.area = k.org GROUP BY 1, 2, 3
)
SELECT year, org, metric, numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS value,
       'annual financial' AS frequency
FROM g
