-- Each organisation's small area and care system from its latest document's postcode, completing unknown postcodes.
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
, q AS (
    SELECT org_code, upper(regexp_replace(postcode, '\s', '', 'g')) AS postcode FROM d WHERE postcode IS NOT NULL
), located AS (
    SELECT q.org_code, q.postcode,
           coalesce(e.lsoa_code, (SELECT p.lsoa_code FROM pc p WHERE starts_with(p.pc, substr(q.postcode, 1, length(q.postcode) - 1))
                                  ORDER BY p.pc LIMIT 1)) AS lsoa_code,
           CASE WHEN e.lsoa_code IS NOT NULL THEN 'exact'
                WHEN EXISTS (SELECT 1 FROM pc p WHERE starts_with(p.pc, substr(q.postcode, 1, length(q.postcode) - 1)))
                THEN 'prefix' END AS matched
    FROM q LEFT JOIN pc e ON e.pc = q.postcode
)
SELECT located.org_code, located.postcode, located.lsoa_code, lsoa_icb.icb AS icb_code, located.matched
FROM located LEFT JOIN lsoa_icb ON lsoa_icb.lsoa11cd = located.lsoa_code
