-- Quarterly general-and-acute bed occupancy, capacity and rate per care system, overnight and day.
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
