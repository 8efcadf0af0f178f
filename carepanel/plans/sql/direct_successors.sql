-- Distinct direct successors per organisation's latest document; NULL when none.
WITH d AS (
    SELECT * FROM org_directory
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
)
, e AS (
    SELECT org_code, unnest(from_json(succs, '[{"succ_type":"VARCHAR","target":"VARCHAR"}]')) AS s
    FROM d
), p AS (
    SELECT DISTINCT org_code, s.target AS successor FROM e WHERE s.succ_type = 'Successor'
)
SELECT d.org_code, p.successor FROM d LEFT JOIN p USING (org_code)
