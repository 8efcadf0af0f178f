-- Quarterly sickness absence of acute organisations with allowed primary roles per care system.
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
