-- Attended appointment counts moved from statistical area codes to care-system health codes.
WITH w AS (
    SELECT member,
           coalesce(stp_ons_code, icb_ons_code, stp_code) AS area_code,
           time_between_book_and_appt,
           CAST(CASE WHEN count(*) = count(count_of_appointments) THEN sum(count_of_appointments) END AS BIGINT)
               AS count_of_appointments
    FROM appointments
    WHERE coalesce(appt_status, appointment_status) = 'Attended'
    GROUP BY 1, 2, 3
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
        SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year, lsoa11cd,
               code AS stp_code
        FROM lsoa_maps WHERE starts_with(field, 'STP')
    ), pops AS (
        SELECT year, lsoa11cd, max(population) AS population FROM (
            SELECT year, lsoa AS lsoa11cd, population FROM a WHERE age = 'All Ages' AND year <> 2021
            UNION ALL SELECT year, lsoa11cd, population FROM r
        ) GROUP BY 1, 2
    ), li AS (
        SELECT lsoa11cd, min(code) AS icb_code FROM lsoa_maps WHERE field = 'ICB22CDH' GROUP BY 1
    )
    SELECT maps.year, maps.lsoa11cd, maps.stp_code, CAST(pops.population AS DOUBLE) AS population, li.icb_code
    FROM maps LEFT JOIN pops ON pops.year = maps.year AND pops.lsoa11cd = maps.lsoa11cd LEFT JOIN li ON li.lsoa11cd = maps.lsoa11cd
), lk AS (
    SELECT DISTINCT * FROM (
        SELECT 2022 AS edition, json_extract_string(properties, '$.icb22cd') AS ons_code,
               json_extract_string(properties, '$.icb22cdh') AS health_code
        FROM code_lookups WHERE source = 'icb_2022_workbook'
        UNION ALL
        SELECT 2023, json_extract_string(properties, '$.icb23cd'), json_extract_string(properties, '$.icb23cdh')
        FROM code_lookups WHERE source = 'icb_2023_boundaries'
    )
), weights AS (
    SELECT year, stp_code AS area, icb_code,
           CASE WHEN sum(sum(population)) OVER (PARTITION BY year, stp_code) <> 0
                THEN sum(population) / sum(sum(population)) OVER (PARTITION BY year, stp_code) END AS weight
    FROM xw WHERE population IS NOT NULL GROUP BY 1, 2, 3
), known AS (
    SELECT DISTINCT year, area FROM weights
), recode AS (
    SELECT ons_code, arg_max(health_code, edition) AS health_code FROM lk
    WHERE ons_code IS NOT NULL AND health_code IS NOT NULL GROUP BY ons_code
), d AS (
    SELECT w.*, 2000 + TRY_CAST(regexp_extract(member, '^[A-Za-z]{3}_([0-9]{2})\.csv$', 1) AS INTEGER) AS year,
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(regexp_extract(member, '^([A-Za-z]{3})_[0-9]{2}\.csv$', 1))) AS month
    FROM w
), e AS (
    SELECT *, greatest(year, 2017) AS wyear FROM d WHERE starts_with(area_code, 'E')
), parts AS (
    SELECT area_code AS org, year, month, time_between_book_and_appt, count_of_appointments * 1.0 AS c
    FROM d WHERE starts_with(area_code, 'Q')
    UNION ALL
    SELECT weights.icb_code, e.year, e.month, e.time_between_book_and_appt, e.count_of_appointments * weights.weight
    FROM e JOIN weights ON weights.year = e.wyear AND weights.area = e.area_code WHERE e.year <= 2021
    UNION ALL
    SELECT recode.health_code, e.year, e.month, e.time_between_book_and_appt, e.count_of_appointments * 1.0
    FROM e JOIN recode ON recode.ons_code = e.area_code
    WHERE NOT coalesce(e.year <= 2021, false)
       OR (e.year <= 2021 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.year = e.wyear AND k.area = e.area_code))
), converted AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, org, time_between_book_and_appt,
           CAST(sum(c) AS DOUBLE) AS count
    FROM parts GROUP BY 1, 2, 3, 4
)
SELECT year, month, org, time_between_book_and_appt, count FROM converted
