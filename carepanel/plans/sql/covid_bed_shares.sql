-- Quarterly share of occupied beds holding COVID patients per care system.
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
