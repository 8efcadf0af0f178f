-- Quarterly admitted and non-admitted over-18-week shares per care system, revisions superseding.
WITH t AS (
    WITH r AS (
        SELECT * FROM sheet_cells WHERE contains(path, '/rtt/')
    ), p AS (
        SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM r
    ), first_label AS (
        SELECT path, arg_min(struct_pack(sheet := sheet, row := row, col := col),
                             sheet_index * 1000000000 + row * 100000 + col) AS l
        FROM r WHERE text = 'Period:' GROUP BY path
    ), label_value AS (
        SELECT f.path, c.text AS ptext
        FROM first_label f LEFT JOIN r c ON c.path = f.path AND c.sheet = f.l.sheet AND c.row = f.l.row AND c.col = f.l.col + 1
    ), t AS (
        SELECT p.path, p.name,
               list_filter(regexp_extract_all(p.name, '[A-Z][a-z]{2}[0-9]{2}'),
                           lambda x: substr(x, 1, 3) IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'))[1]
                   AS token,
               trim(v.ptext) AS ptext
        FROM p LEFT JOIN label_value v USING (path)
    ), ym AS (
        SELECT path, name,
               CASE WHEN token IS NOT NULL THEN 2000 + CAST(substr(token, 4, 2) AS INTEGER)
                    WHEN regexp_matches(ptext, '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}$')
                    THEN CAST(regexp_extract(ptext, '([0-9]{4})$', 1) AS INTEGER) END AS year,
               CASE WHEN token IS NOT NULL
                    THEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(token, 1, 3))
                    WHEN regexp_matches(ptext, '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}$')
                    THEN list_position(['January','February','March','April','May','June','July','August','September',
                                        'October','November','December'], regexp_extract(ptext, '^([A-Za-z]+)', 1)) END AS month
        FROM t
    ), catalogue AS (
        SELECT path,
               CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
               CASE WHEN contains(name, 'Adjusted') THEN 'Adjusted' WHEN contains(name, 'NonAdmitted') THEN 'NonAdmitted'
                    WHEN contains(name, 'Admitted') THEN 'Admitted' END AS variant
        FROM ym
    ), pick AS (
        SELECT path, CASE WHEN bool_or(sheet = 'System') THEN 'System' WHEN bool_or(sheet = 'ICB') THEN 'ICB'
                          ELSE 'Commissioner' END AS sheet
        FROM r WHERE sheet IN ('System', 'ICB', 'Commissioner') GROUP BY path
    ), c AS (
        SELECT r.*, CASE WHEN r.sheet = 'Commissioner' THEN 1 ELSE 0 END AS shift
        FROM r JOIN pick USING (path, sheet) WHERE r.row >= 12
    ), rl AS (
        SELECT path, row, max(text) FILTER (WHERE col = shift + 1) AS org, max(text) FILTER (WHERE col = shift + 2) AS org_name,
               max(text) FILTER (WHERE col = shift + 4) AS function
        FROM c GROUP BY 1, 2
    ), d AS (
        SELECT c.path, rl.org, rl.org_name, h.text AS measure,
               CASE WHEN c.number IS NULL AND trim(c.text) = '-' THEN 0.0
                    ELSE coalesce(c.number, TRY_CAST(trim(c.text) AS DOUBLE)) END AS value
        FROM c JOIN rl USING (path, row) LEFT JOIN c h ON h.path = c.path AND h.row = 12 AND h.col = c.col
        WHERE c.row > 12 AND rl.function = 'Total'
    ), g AS (
        SELECT path, org, org_name,
               coalesce(sum(value) FILTER (WHERE measure IN ('>0-1','>1-2','>2-3','>3-4','>4-5','>5-6','>6-7','>7-8','>8-9',
                   '>9-10','>10-11','>11-12','>12-13','>13-14','>14-15','>15-16','>16-17','>17-18')), 0) AS bands,
               max(value) FILTER (WHERE measure = 'Total number of completed pathways (with a known clock start)') AS denominator
        FROM d GROUP BY 1, 2, 3
    )
    SELECT k.year, k.month, k.variant, g.org, g.org_name, 'Proportion of completed pathways over 18 weeks' AS metric,
           g.denominator - g.bands AS numerator, g.denominator,
           CASE WHEN g.denominator <> 0 THEN (g.denominator - g.bands) / g.denominator END AS value, 'monthly' AS frequency
    FROM g JOIN catalogue k USING (path)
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
), revised AS (
    SELECT DISTINCT year, month FROM t WHERE variant = 'Adjusted'
), r AS (
    SELECT * FROM t WHERE variant = 'Admitted' AND (year, month) NOT IN (SELECT (year, month) FROM revised)
    UNION ALL SELECT year, month, 'Admitted', org, org_name, metric, numerator, denominator, value, frequency
              FROM t WHERE variant = 'Adjusted'
    UNION ALL SELECT * FROM t WHERE variant NOT IN ('Admitted', 'Adjusted')
), s AS (
    SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, CAST(((month - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter, xw.icb_code AS org, r.variant,
           coalesce(sum(r.numerator), 0) AS numerator, coalesce(sum(r.denominator), 0) AS denominator
    FROM r JOIN xw ON xw.health_org_code = r.org WHERE r.org IS DISTINCT FROM '-'
    GROUP BY 1, 2, 3, 4
)
SELECT year, quarter, org,
       max(CASE WHEN denominator <> 0 THEN numerator / denominator END) FILTER (WHERE variant = 'Admitted')
           AS admitted_over_18_weeks,
       max(CASE WHEN denominator <> 0 THEN numerator / denominator END) FILTER (WHERE variant = 'NonAdmitted')
           AS non_admitted_over_18_weeks
FROM s GROUP BY 1, 2, 3
