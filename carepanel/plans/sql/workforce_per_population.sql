-- Quarterly workforce per 1,000 registered population and staff-mix shares per care system.
WITH w AS (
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
), xw AS (
    WITH d AS (
        SELECT * FROM org_directory
        QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
    ), valid AS (
        SELECT DISTINCT code AS icb FROM (
            SELECT json_extract_string(properties, '$.icb22cdh') AS code FROM code_lookups
            UNION ALL SELECT json_extract_string(properties, '$.icb23cdh') FROM code_lookups
        ) WHERE code IS NOT NULL
    ), succ AS (
        SELECT DISTINCT org_code, s.target AS successor FROM (
            SELECT org_code, unnest(from_json(succs, '[{"succ_type":"VARCHAR","target":"VARCHAR"}]')) AS s FROM d
        ) WHERE s.succ_type = 'Successor'
    ), cand AS (
        SELECT d.org_code, coalesce(succ.successor, d.org_code) AS candidate FROM d LEFT JOIN succ USING (org_code)
    ), par AS (
        SELECT DISTINCT org_code, r.target AS parent FROM (
            SELECT org_code, unnest(from_json(rels, '[{"status":"VARCHAR","rel_id":"VARCHAR","target":"VARCHAR"}]')) AS r
            FROM d
        ) WHERE r.status = 'Active'
    ), pc AS (
        SELECT upper(regexp_replace(postcode, '\s', '', 'g')) AS pc, min(lsoa_code) AS lsoa_code
        FROM postcodes GROUP BY 1
    ), lsoa_icb AS (
        SELECT DISTINCT lsoa11cd, code AS icb FROM lsoa_maps WHERE field = 'ICB22CDH'
    )
    , self AS (
        SELECT d.org_code, d.org_code AS icb FROM d JOIN valid ON valid.icb = d.org_code
    ), via_parent AS (
        SELECT DISTINCT cand.org_code, par.parent AS icb
        FROM cand JOIN par ON par.org_code = cand.candidate JOIN valid ON valid.icb = par.parent
    ), pcs AS (
        SELECT DISTINCT o.org_code, upper(regexp_replace(coalesce(o.postcode, cd.postcode), '\s', '', 'g')) AS postcode
        FROM cand JOIN d o ON o.org_code = cand.org_code LEFT JOIN d cd ON cd.org_code = cand.candidate
        WHERE coalesce(o.postcode, cd.postcode) IS NOT NULL
    ), via_pc AS (
        SELECT DISTINCT pcs.org_code, li.icb
        FROM pcs
        JOIN lsoa_icb li ON li.lsoa11cd = coalesce(
            (SELECT e.lsoa_code FROM pc e WHERE e.pc = pcs.postcode),
            (SELECT p.lsoa_code FROM pc p WHERE starts_with(p.pc, substr(pcs.postcode, 1, length(pcs.postcode) - 1))
             ORDER BY p.pc LIMIT 1))
    ), chosen AS (
        SELECT * FROM self
        UNION SELECT * FROM via_parent WHERE org_code NOT IN (SELECT org_code FROM self)
        UNION SELECT * FROM via_pc WHERE org_code NOT IN (SELECT org_code FROM self)
                                     AND org_code NOT IN (SELECT org_code FROM via_parent)
    )
    SELECT org_code AS health_org_code, icb AS icb_code, count(*) OVER (PARTITION BY org_code) AS divisor
    FROM (SELECT DISTINCT org_code, icb FROM chosen WHERE icb IS NOT NULL)
), popq AS (
    WITH p AS (
        WITH typed AS (
            SELECT file_name, bool_or(org_type IS NOT NULL) AS t FROM patient_lists GROUP BY file_name
        ), kept AS (
            SELECT p.* FROM patient_lists p JOIN typed USING (file_name)
            WHERE age = 'ALL' AND sex = 'ALL' AND (NOT t OR coalesce(org_type IN ('CCG', 'ICB'), false))
        )
        SELECT TRY_CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year,
               CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                    regexp_extract(lower(file_name), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)', 1)), 0) AS INTEGER)
                   AS month,
               coalesce(ccg_code, nhse_ccg_code, org_code) AS org,
               CAST(CASE WHEN count(*) = count(coalesce(number_of_patients, total_all))
                         THEN sum(coalesce(number_of_patients, total_all)) END AS BIGINT) AS denominator
        FROM kept
        GROUP BY 1, 2, 3
    ), valid AS (
        SELECT DISTINCT code FROM (
            SELECT json_extract_string(properties, '$.icb22cdh') AS code FROM code_lookups
            UNION ALL SELECT json_extract_string(properties, '$.icb23cdh') FROM code_lookups
        ) WHERE code IS NOT NULL
    ), ccg AS (
        SELECT DISTINCT trim(regexp_extract(tr, '<td[^>]*>(.*?)</td>.*', 1)) AS ccg_code,
               trim(regexp_replace(regexp_extract_all(tr, '<td[^>]*>(.*?)</td>', 1)[3], '<[^>]*>', '', 'g')) AS icb_code
        FROM (
            SELECT unnest(regexp_extract_all(regexp_extract(html, '(?s)<tbody[^>]*>(.*?)</tbody>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1)) AS tr
            FROM web_pages WHERE ends_with(page_url, 'ccg-to-icb')
        ) WHERE len(regexp_extract_all(tr, '<td[^>]*>(.*?)</td>', 1)) = 4
    ), mapping AS (
        SELECT code AS org, code AS target FROM valid
        UNION ALL SELECT ccg_code, icb_code FROM ccg WHERE ccg_code NOT IN (SELECT code FROM valid)
    ), pop AS (
        SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, CAST(((month - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter, mapping.target AS org, CAST(sum(p.denominator) AS DOUBLE) AS population
        FROM p JOIN mapping USING (org)
        WHERE p.month IN (1, 4, 7, 10) AND p.org IS NOT NULL AND p.org <> 'UNKNOWN'
        GROUP BY 1, 2, 3
    )
    SELECT year, quarter, org, population FROM pop
), m AS (
    SELECT w.year, w.month, xw.icb_code AS org, w.staff_group, sum(w.fte / xw.divisor) AS fte
    FROM w JOIN xw ON xw.health_org_code = w.org GROUP BY 1, 2, 3, 4
), q AS (
    SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, CAST(((month - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter, org,
           avg(fte) FILTER (WHERE staff_group = 'Total') AS total,
           avg(fte) FILTER (WHERE staff_group = 'HCHS Doctors') AS doctors,
           avg(fte) FILTER (WHERE staff_group = 'Nurses & health visitors') AS nurses,
           avg(fte) FILTER (WHERE staff_group = 'Ambulance staff') AS ambulance,
           avg(fte) FILTER (WHERE staff_group = 'Scientific, therapeutic & technical staff') AS technical,
           avg(fte) FILTER (WHERE staff_group = 'Consultant') AS c1,
           avg(fte) FILTER (WHERE staff_group = 'Associate Specialist') AS c2,
           avg(fte) FILTER (WHERE staff_group = 'Staff Grade') AS c3,
           avg(fte) FILTER (WHERE staff_group = 'Specialty Doctor') AS c4,
           avg(fte) FILTER (WHERE staff_group = 'Managers') AS mg1,
           avg(fte) FILTER (WHERE staff_group = 'Senior managers') AS mg2
    FROM m GROUP BY 1, 2, 3
)
SELECT q.year, q.quarter, q.org,
       CASE WHEN p.population <> 0 THEN q.total * 1000 / p.population END AS workforce_per_1000_pop,
       CASE WHEN p.population <> 0 THEN q.doctors * 1000 / p.population END AS doctors_per_1000_pop,
       CASE WHEN p.population <> 0 THEN q.nurses * 1000 / p.population END AS nurses_per_1000_pop,
       CASE WHEN p.population <> 0 THEN q.ambulance * 1000 / p.population END AS ambulance_staff_per_1000_pop,
       CASE WHEN p.population <> 0 THEN q.technical * 1000 / p.population END AS technical_staff_per_1000_pop,
       CASE WHEN q.doctors <> 0 THEN (q.c1 + q.c2 + q.c3 + q.c4) / q.doctors END AS senior_doctors_proportion_of_doctors,
       CASE WHEN q.total <> 0 THEN (q.mg1 + q.mg2) / q.total END AS managers_proportion_of_total_staff
FROM q JOIN popq p ON p.year = q.year AND p.quarter = q.quarter AND p.org = q.org
