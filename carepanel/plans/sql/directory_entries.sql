-- Latest directory document per organisation as one row per relation, successor and role entry.
WITH d AS (
    SELECT * FROM org_directory
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
), e AS (
    SELECT org_code, postcode,
           list_concat(
               list_transform(coalesce(from_json(rels, '[{"status":"VARCHAR","rel_id":"VARCHAR","target":"VARCHAR"}]'), []),
                              lambda r: {'kind': 'rel', 'target': r.target, 'detail': r.status}),
               list_transform(coalesce(from_json(succs, '[{"succ_type":"VARCHAR","target":"VARCHAR"}]'), []),
                              lambda s: {'kind': 'succ', 'target': s.target, 'detail': s.succ_type}),
               list_transform(coalesce(from_json(roles, '[{"id":"VARCHAR","primary_role":"BOOLEAN"}]'), []),
                              lambda r: {'kind': 'role', 'target': r.id,
                                         'detail': CASE WHEN r.primary_role THEN 'primary'
                                                        WHEN NOT r.primary_role THEN 'other' END})) AS entries
    FROM d
)
SELECT org_code, x.kind, x.target, x.detail, postcode FROM e, unnest(entries) AS u(x)
UNION ALL
SELECT org_code, NULL, NULL, NULL, postcode FROM e WHERE len(entries) = 0
