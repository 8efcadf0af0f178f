-- Distinct active parents per organisation's latest document; NULL when none.
WITH d AS (
    SELECT * FROM org_directory
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
)
, e AS (
    SELECT org_code, unnest(from_json(rels, '[{"status":"VARCHAR","rel_id":"VARCHAR","target":"VARCHAR"}]')) AS r
    FROM d
), p AS (
    SELECT DISTINCT org_code, r.target AS parent FROM e WHERE r.status = 'Active'
)
SELECT d.org_code, p.parent FROM d LEFT JOIN p USING (org_code)
