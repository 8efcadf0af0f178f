-- Primary role per organisation's latest document and whether it is an allowed provider type.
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
