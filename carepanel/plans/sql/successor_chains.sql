-- Current codes reached through successor links, at their shortest distance; cycles give NULL.
WITH RECURSIVE d AS (
    SELECT * FROM org_directory
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
), edges AS (
    SELECT DISTINCT org_code AS src, s.target AS dst FROM (
        SELECT org_code, unnest(from_json(succs, '[{"succ_type":"VARCHAR","target":"VARCHAR"}]')) AS s FROM d
    ) WHERE s.succ_type = 'Successor' AND s.target IS NOT NULL
), walk(origin, node, hops, seen) AS (
    SELECT src, dst, 1, [src, dst] FROM edges
    UNION ALL
    SELECT w.origin, e.dst, w.hops + 1, list_append(w.seen, e.dst)
    FROM walk w JOIN edges e ON e.src = w.node
    WHERE NOT list_contains(w.seen, e.dst)
), reach AS (
    SELECT origin, node, min(hops) AS hops FROM walk GROUP BY 1, 2
), terminal AS (
    SELECT origin AS org_code, node AS current_code, CAST(hops AS INTEGER) AS hops FROM reach
    WHERE node NOT IN (SELECT src FROM edges)
)
SELECT * FROM terminal
UNION ALL
SELECT org_code, org_code, 0 FROM d WHERE org_code NOT IN (SELECT src FROM edges)
UNION ALL
SELECT DISTINCT src, NULL, NULL FROM edges WHERE src NOT IN (SELECT org_code FROM terminal)
