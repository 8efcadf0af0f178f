-- The quarterly care-system panel: beds joined with sickness, COVID, workforce and recovery measures.
WITH beds AS (
    WITH t AS (
        WITH c AS (
            SELECT *, regexp_extract(path, '[^/]*$') AS name FROM sheet_cells
            WHERE starts_with(regexp_extract(path, '[^/]*$'), 'Beds') AND sheet = 'NHS Trust by Sector'
              AND row > 13 AND row NOT IN (16, 17) AND col > 1 AND col NOT IN (12, 18)
        ), rl AS (
            SELECT path, sheet, row,
                   max(text) FILTER (WHERE col = 2) AS year_text, max(text) FILTER (WHERE col = 3) AS period,
                   max(text) FILTER (WHERE col = 4) AS at_code, max(text) FILTER (WHERE col = 5) AS org,
                   max(text) FILTER (WHERE col = 6) AS org_name
            FROM c GROUP BY 1, 2, 3
        ), d AS (
            SELECT c.*,
                   (SELECT b.text FROM c b WHERE b.path = c.path AND b.sheet = c.sheet AND b.row = 14 AND b.col <= c.col
                    ORDER BY b.col DESC LIMIT 1) AS block,
                   (SELECT k.text FROM c k WHERE k.path = c.path AND k.sheet = c.sheet AND k.row = 15 AND k.col = c.col) AS category
            FROM c WHERE row >= 18 AND col >= 7
        ), k AS (
            SELECT CASE WHEN regexp_matches(rl.year_text, '^[0-9]{4}-[0-9]{2}$') THEN CAST(substr(rl.year_text, 1, 4) AS INTEGER)
                        ELSE -999 END AS year,
                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                 CASE WHEN lower(trim(rl.period)) IN ('january','february','march','april','may','june','july',
                                           'august','september','october','november','december','jan','feb','mar','apr','jun',
                                           'jul','aug','sep','oct','nov','dec')
                                      THEN substr(lower(trim(rl.period)), 1, 3) END) AS m,
                   rl.at_code, rl.org, rl.org_name,
                   'Bed availability - ' || CASE WHEN contains(d.name, '-Overnight-') THEN 'Overnight'
                                                 WHEN contains(d.name, '-Day-') THEN 'Day' END || ' - ' || d.category AS metric,
                   d.block, d.number
            FROM d JOIN rl USING (path, sheet, row)
        )
        SELECT year, CAST(CASE WHEN m IS NOT NULL THEN ((m - 4 + 12) % 12) // 3 + 1 END AS INTEGER) AS quarter,
               at_code, org, org_name, metric,
               max(number) FILTER (WHERE block = 'Occupied') AS numerator,
               max(number) FILTER (WHERE block = 'Available') AS denominator,
               max(number) FILTER (WHERE block NOT IN ('Occupied', 'Available')) AS value,
               'quarterly' AS frequency
        FROM k GROUP BY 1, 2, 3, 4, 5, 6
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
    ), n AS (
        SELECT t.year, t.quarter, xw.icb_code AS org,
               CAST(coalesce(sum(t.numerator / coalesce(xw.divisor, 1)), 0) AS DOUBLE) AS occ,
               CAST(coalesce(sum(t.denominator / coalesce(xw.divisor, 1)), 0) AS DOUBLE) AS cap
        FROM t LEFT JOIN xw ON xw.health_org_code = t.org
        WHERE t.metric = 'Bed availability - Overnight - General & Acute'
        GROUP BY 1, 2, 3
    ), d AS (
        SELECT t.year, t.quarter, xw.icb_code AS org,
               CAST(coalesce(sum(t.numerator / coalesce(xw.divisor, 1)), 0) AS DOUBLE) AS occ,
               CAST(coalesce(sum(t.denominator / coalesce(xw.divisor, 1)), 0) AS DOUBLE) AS cap
        FROM t LEFT JOIN xw ON xw.health_org_code = t.org
        WHERE t.metric = 'Bed availability - Day - General & Acute'
        GROUP BY 1, 2, 3
    )
    SELECT n.year, n.quarter, n.org, n.occ AS overnight_bed_occupancy, n.cap AS overnight_bed_capacity,
           CASE WHEN n.cap <> 0 THEN n.occ / n.cap END AS overnight_occupancy_rate,
           d.occ AS day_bed_occupancy, d.cap AS day_bed_capacity, CASE WHEN d.cap <> 0 THEN d.occ / d.cap END AS day_occupancy_rate
    FROM n LEFT JOIN d ON n.year = d.year AND n.quarter = d.quarter AND n.org IS NOT DISTINCT FROM d.org
), sick AS (
    WITH s AS (
        WITH r AS (
            SELECT upper(trim(org_code)) AS org, release, org_type,
                   fte_days_sick AS s, fte_days_available AS a,
                   CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[A-Za-z]{3}$') THEN TRY_CAST(substr(trim(date), 1, 4) AS INTEGER)
                        ELSE TRY_CAST(regexp_extract(trim(date), '([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) END AS year,
                   CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[A-Za-z]{3}$')
                        THEN CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                             lower(substr(trim(date), 6, 3))), 0) AS INTEGER)
                        ELSE TRY_CAST(regexp_extract(trim(date), '([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) END AS month
            FROM sickness_rows
        ), u AS (
            SELECT *, bool_or(release = 'monthly') OVER (PARTITION BY org, year, month) AS has_monthly FROM r
        ), series AS (
            SELECT org, year, month,
                   CASE WHEN min(org_type) = max(org_type) THEN min(org_type) END AS org_type,
                   CASE WHEN count(*) = count(s) THEN sum(s) END AS fte_sick_days,
                   CASE WHEN count(*) = count(a) THEN sum(a) END AS fte_available_days
            FROM u WHERE release = 'monthly' OR NOT has_monthly
            GROUP BY org, year, month
        )
        SELECT org, year, month, org_type, fte_sick_days, fte_available_days,
               CASE WHEN fte_available_days <> 0 THEN fte_sick_days / fte_available_days END AS sickness_rate
        FROM series
    ), roles AS (
        WITH d AS (
            SELECT * FROM org_directory
            QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
        )
        , r AS (
            SELECT org_code,
                   list_filter(from_json(roles, '[{"id":"VARCHAR","primary_role":"BOOLEAN"}]'),
                               lambda x: coalesce(x.primary_role, false))[1].id AS role_id
            FROM d
        )
        SELECT org_code, role_id, coalesce(role_id IN ('RO107', 'RO157', 'RO172', 'RO197'), false) AS allowed FROM r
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
    ), m AS (
        SELECT s.year, s.month, xw.icb_code AS org,
               sum(s.fte_sick_days / xw.divisor) AS sick, sum(s.fte_available_days / xw.divisor) AS avail
        FROM s JOIN roles ON roles.org_code = s.org JOIN xw ON xw.health_org_code = s.org
        WHERE s.org_type = 'Acute' AND roles.role_id IN ('RO107', 'RO157', 'RO172', 'RO197')
        GROUP BY 1, 2, 3
    ), q AS (
        SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, CAST(((month - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter, org, avg(sick) AS fte_sick_days, avg(avail) AS fte_available_days
        FROM m GROUP BY 1, 2, 3
    )
    SELECT year, quarter, org, fte_sick_days, fte_available_days,
           CASE WHEN fte_available_days <> 0 THEN fte_sick_days / fte_available_days END AS sickness_rate
    FROM q
), covid AS (
    WITH xw AS (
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
    ), cells AS (
        SELECT c.path, c.sheet, c.row, c.number, c.text, h.text AS label,
               (SELECT k.text FROM sheet_cells k WHERE k.path = c.path AND k.sheet = c.sheet AND k.row = c.row AND k.col =
                   (SELECT kh.col FROM sheet_cells kh WHERE kh.path = c.path AND kh.sheet = c.sheet AND kh.row = 1 AND kh.text = 'Code'
                    ORDER BY kh.col LIMIT 1)) AS code
        FROM sheet_cells c JOIN sheet_cells h ON h.path = c.path AND h.sheet = c.sheet AND h.row = 1 AND h.col = c.col
        WHERE contains(c.path, '/covid/') AND c.sheet IN ('Occupied_Beds_Quarter', 'Covid_Beds_Quarter') AND c.row > 1
          AND regexp_matches(trim(h.text), '^Q[1-4] [0-9]{4}$')
    ), rows_ AS (
        SELECT DISTINCT c.path, c.sheet, c.row, h.text AS label,
               (SELECT k.text FROM sheet_cells k WHERE k.path = c.path AND k.sheet = c.sheet AND k.row = c.row AND k.col =
                   (SELECT kh.col FROM sheet_cells kh WHERE kh.path = c.path AND kh.sheet = c.sheet AND kh.row = 1 AND kh.text = 'Code'
                    ORDER BY kh.col LIMIT 1)) AS code
        FROM sheet_cells c JOIN sheet_cells h ON h.path = c.path AND h.sheet = c.sheet AND h.row = 1
        WHERE contains(c.path, '/covid/') AND c.sheet IN ('Occupied_Beds_Quarter', 'Covid_Beds_Quarter') AND c.row > 1
          AND regexp_matches(trim(h.text), '^Q[1-4] [0-9]{4}$')
    ), vals AS (
        SELECT r.sheet, r.code, CAST(substr(trim(r.label), 2, 1) AS INTEGER) AS quarter,
               CAST(substr(trim(r.label), 4, 4) AS INTEGER) AS year,
               c.number AS value
        FROM rows_ r LEFT JOIN cells c ON c.path = r.path AND c.sheet = r.sheet AND c.row = r.row AND c.label = r.label
    ), both_ AS (
        SELECT cv.code, cv.year, cv.quarter, cv.value AS covid_beds, ov.value AS occupied_beds
        FROM vals cv LEFT JOIN vals ov ON ov.sheet = 'Occupied_Beds_Quarter' AND ov.code = cv.code AND ov.year = cv.year
                                       AND ov.quarter = cv.quarter
        WHERE cv.sheet = 'Covid_Beds_Quarter'
    ), g AS (
        SELECT b.year, b.quarter, xw.icb_code AS org,
               CAST(coalesce(sum(b.covid_beds / xw.divisor), 0) AS DOUBLE) AS covid_beds,
               CAST(coalesce(sum(b.occupied_beds / xw.divisor), 0) AS DOUBLE) AS occupied_beds
        FROM both_ b JOIN xw ON xw.health_org_code = b.code GROUP BY 1, 2, 3
    )
    SELECT year, quarter, org, covid_beds, occupied_beds,
           CASE WHEN occupied_beds <> 0 THEN covid_beds / occupied_beds END AS covid_occupancy_rate
    FROM g
), wf AS (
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
), rec AS (
    WITH b AS (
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
        , xw AS (
            SELECT org_code AS provider, icb, count(*) OVER (PARTITION BY org_code) AS divisor
            FROM (SELECT DISTINCT org_code, icb FROM chosen WHERE icb IS NOT NULL)
        ), e AS (
            SELECT provider_org_code AS provider, rtt_part_description,
                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                 lower(substr(trim(monthyr), 1, 3))) AS m,
                   2000 + TRY_CAST(substr(trim(monthyr), 4, 2) AS INTEGER) AS y,
                   gt_00_to_01_weeks_sum_1 + gt_01_to_02_weeks_sum_1 + gt_02_to_03_weeks_sum_1 + gt_03_to_04_weeks_sum_1 + gt_04_to_05_weeks_sum_1 + gt_05_to_06_weeks_sum_1 + gt_06_to_07_weeks_sum_1 + gt_07_to_08_weeks_sum_1 + gt_08_to_09_weeks_sum_1 + gt_09_to_10_weeks_sum_1 + gt_10_to_11_weeks_sum_1 + gt_11_to_12_weeks_sum_1 + gt_12_to_13_weeks_sum_1 + gt_13_to_14_weeks_sum_1 + gt_14_to_15_weeks_sum_1 + gt_15_to_16_weeks_sum_1 + gt_16_to_17_weeks_sum_1 + gt_17_to_18_weeks_sum_1 AS weeks_0_18,
                   gt_18_to_19_weeks_sum_1 + gt_19_to_20_weeks_sum_1 + gt_20_to_21_weeks_sum_1 + gt_21_to_22_weeks_sum_1 + gt_22_to_23_weeks_sum_1 + gt_23_to_24_weeks_sum_1 + gt_24_to_25_weeks_sum_1 + gt_25_to_26_weeks_sum_1 + gt_26_to_27_weeks_sum_1 + gt_27_to_28_weeks_sum_1 + gt_28_to_29_weeks_sum_1 + gt_29_to_30_weeks_sum_1 + gt_30_to_31_weeks_sum_1 + gt_31_to_32_weeks_sum_1 + gt_32_to_33_weeks_sum_1 + gt_33_to_34_weeks_sum_1 + gt_34_to_35_weeks_sum_1 + gt_35_to_36_weeks_sum_1 + gt_36_to_37_weeks_sum_1 + gt_37_to_38_weeks_sum_1 + gt_38_to_39_weeks_sum_1 + gt_39_to_40_weeks_sum_1 + gt_40_to_41_weeks_sum_1 + gt_41_to_42_weeks_sum_1 + gt_42_to_43_weeks_sum_1 + gt_43_to_44_weeks_sum_1 + gt_44_to_45_weeks_sum_1 + gt_45_to_46_weeks_sum_1 + gt_46_to_47_weeks_sum_1 + gt_47_to_48_weeks_sum_1 + gt_48_to_49_weeks_sum_1 + gt_49_to_50_weeks_sum_1 + gt_50_to_51_weeks_sum_1 + gt_51_to_52_weeks_sum_1 AS weeks_18_52,
                   gt_52_to_53_weeks_sum_1 + gt_53_to_54_weeks_sum_1 + gt_54_to_55_weeks_sum_1 + gt_55_to_56_weeks_sum_1 + gt_56_to_57_weeks_sum_1 + gt_57_to_58_weeks_sum_1 + gt_58_to_59_weeks_sum_1 + gt_59_to_60_weeks_sum_1 + gt_60_to_61_weeks_sum_1 + gt_61_to_62_weeks_sum_1 + gt_62_to_63_weeks_sum_1 + gt_63_to_64_weeks_sum_1 + gt_64_to_65_weeks_sum_1 + gt_65_to_66_weeks_sum_1 + gt_66_to_67_weeks_sum_1 + gt_67_to_68_weeks_sum_1 + gt_68_to_69_weeks_sum_1 + gt_69_to_70_weeks_sum_1 + gt_70_to_71_weeks_sum_1 + gt_71_to_72_weeks_sum_1 + gt_72_to_73_weeks_sum_1 + gt_73_to_74_weeks_sum_1 + gt_74_to_75_weeks_sum_1 + gt_75_to_76_weeks_sum_1 + gt_76_to_77_weeks_sum_1 + gt_77_to_78_weeks_sum_1 + gt_78_to_79_weeks_sum_1 + gt_79_to_80_weeks_sum_1 + gt_80_to_81_weeks_sum_1 + gt_81_to_82_weeks_sum_1 + gt_82_to_83_weeks_sum_1 + gt_83_to_84_weeks_sum_1 + gt_84_to_85_weeks_sum_1 + gt_85_to_86_weeks_sum_1 + gt_86_to_87_weeks_sum_1 + gt_87_to_88_weeks_sum_1 + gt_88_to_89_weeks_sum_1 + gt_89_to_90_weeks_sum_1 + gt_90_to_91_weeks_sum_1 + gt_91_to_92_weeks_sum_1 + gt_92_to_93_weeks_sum_1 + gt_93_to_94_weeks_sum_1 + gt_94_to_95_weeks_sum_1 + gt_95_to_96_weeks_sum_1 + gt_96_to_97_weeks_sum_1 + gt_97_to_98_weeks_sum_1 + gt_98_to_99_weeks_sum_1 + gt_99_to_100_weeks_sum_1 + gt_100_to_101_weeks_sum_1 + gt_101_to_102_weeks_sum_1 + gt_102_to_103_weeks_sum_1 + gt_103_to_104_weeks_sum_1 AS weeks_52_104,
                   gt_104_weeks_sum_1 AS weeks_104_plus, total, total_all
            FROM rtt_extract WHERE treatment_function_name = 'Total'
        ), q AS (
            SELECT provider, rtt_part_description, CASE WHEN m <= 3 THEN y - 1 ELSE y END AS year,
                   CAST(((m - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter,
                   sum(weeks_0_18) AS weeks_0_18, sum(weeks_18_52) AS weeks_18_52, sum(weeks_52_104) AS weeks_52_104,
                   sum(weeks_104_plus) AS weeks_104_plus, sum(total) AS total, sum(total_all) AS total_all
            FROM e GROUP BY 1, 2, 3, 4
        )
        SELECT CAST(q.year AS INTEGER) AS year, q.quarter, xw.icb AS org, q.rtt_part_description,
               sum(weeks_0_18 / divisor) AS weeks_0_18, sum(weeks_18_52 / divisor) AS weeks_18_52,
               sum(weeks_52_104 / divisor) AS weeks_52_104, sum(weeks_104_plus / divisor) AS weeks_104_plus,
               sum(total / divisor) AS total, sum(total_all / divisor) AS total_all
        FROM q JOIN xw USING (provider)
        GROUP BY 1, 2, 3, 4
    ), w AS (
        SELECT year, quarter, org,
               max(total) FILTER (WHERE rtt_part_description = 'Completed Pathways For Admitted Patients') AS completed_admitted,
               max(total) FILTER (WHERE rtt_part_description = 'Completed Pathways For Non-Admitted Patients') AS completed_non_admitted
        FROM b GROUP BY 1, 2, 3
    ), a AS (
        SELECT *, completed_admitted + completed_non_admitted AS completed_all FROM w
    ), base AS (
        SELECT org, completed_admitted AS ba, completed_non_admitted AS bn, completed_all AS bl FROM a WHERE year = 2018 AND quarter = 1
    )
    SELECT a.year, a.quarter, a.org, a.completed_admitted, a.completed_non_admitted, a.completed_all,
           CASE WHEN base.ba <> 0 THEN a.completed_admitted / base.ba END AS completed_admitted_vs_baseline,
           CASE WHEN base.bn <> 0 THEN a.completed_non_admitted / base.bn END AS completed_non_admitted_vs_baseline,
           CASE WHEN base.bl <> 0 THEN a.completed_all / base.bl END AS completed_all_vs_baseline
    FROM a LEFT JOIN base ON base.org IS NOT DISTINCT FROM a.org
)
SELECT b.year, b.quarter, b.org, b.overnight_bed_occupancy, b.overnight_bed_capacity, b.overnight_occupancy_rate,
       b.day_bed_occupancy, b.day_bed_capacity, b.day_occupancy_rate,
       s.fte_sick_days, s.fte_available_days, s.sickness_rate,
       c.covid_beds, c.occupied_beds, c.covid_occupancy_rate,
       w.workforce_per_1000_pop, w.doctors_per_1000_pop, w.nurses_per_1000_pop, w.ambulance_staff_per_1000_pop,
       w.technical_staff_per_1000_pop, w.senior_doctors_proportion_of_doctors, w.managers_proportion_of_total_staff,
       r.completed_admitted, r.completed_non_admitted, r.completed_all, r.completed_admitted_vs_baseline,
       r.completed_non_admitted_vs_baseline, r.completed_all_vs_baseline
FROM beds b
LEFT JOIN sick s ON s.year = b.year AND s.quarter = b.quarter AND s.org IS NOT DISTINCT FROM b.org
LEFT JOIN covid c ON c.year = b.year AND c.quarter = b.quarter AND c.org IS NOT DISTINCT FROM b.org
LEFT JOIN wf w ON w.year = b.year AND w.quarter = b.quarter AND w.org IS NOT DISTINCT FROM b.org
LEFT JOIN rec r ON r.year = b.year AND r.quarter = b.quarter AND r.org IS NOT DISTINCT FROM b.org
