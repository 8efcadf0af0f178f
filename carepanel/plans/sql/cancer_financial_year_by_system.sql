-- Financial-year within-standard shares per care system and sheet, from summed quarterly counts.
WITH q AS (
    WITH t AS (
        WITH c AS (
            SELECT * FROM sheet_cells WHERE contains(path, '/cancer/') AND starts_with(sheet, '62') AND row > 3
        ), rl AS (
            SELECT path, sheet, row, max(text) FILTER (WHERE col = 1) AS org, max(text) FILTER (WHERE col = 2) AS org_name
            FROM c GROUP BY 1, 2, 3
        ), periods AS (
            SELECT path, sheet, col,
                   coalesce(date, TRY_CAST(trim(text) AS DATE), TRY_CAST(try_strptime(trim(text), '%B %Y') AS DATE)) AS pdate
            FROM c WHERE row = 4
        ), d AS (
            SELECT c.*,
                   (SELECT p.pdate FROM periods p WHERE p.path = c.path AND p.sheet = c.sheet AND p.col <= c.col
                    ORDER BY p.col DESC LIMIT 1) AS pdate,
                   (SELECT h.text FROM c h WHERE h.path = c.path AND h.sheet = c.sheet AND h.row = 5 AND h.col = c.col) AS type
            FROM c WHERE row > 5 AND col > 2
        ), g AS (
            SELECT CAST(year(pdate) AS INTEGER) AS year, CAST(month(pdate) AS INTEGER) AS month, rl.org, rl.org_name, d.sheet,
                   max(number) FILTER (WHERE type = 'Within Standard') AS numerator,
                   max(number) FILTER (WHERE type = 'Total Treated') AS denominator
            FROM d JOIN rl USING (path, sheet, row)
            WHERE type IN ('Within Standard', 'Total Treated')
            GROUP BY 1, 2, 3, 4, 5
        )
        SELECT year, month, org, org_name, sheet || ' (proportion within standard)' AS metric, numerator, denominator,
               CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'monthly' AS frequency
        FROM g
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
    ), q AS (
        SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, CAST(((month - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter, xw.icb_code AS org, t.metric,
               CAST(coalesce(sum(t.numerator / xw.divisor), 0) AS DOUBLE) AS numerator,
               CAST(coalesce(sum(t.denominator / xw.divisor), 0) AS DOUBLE) AS denominator
        FROM t JOIN xw ON xw.health_org_code = t.org GROUP BY 1, 2, 3, 4
    )
    SELECT year, quarter, org, metric, numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'quarterly' AS frequency FROM q
), y AS (
    SELECT year, org, metric, CAST(coalesce(sum(numerator), 0) AS DOUBLE) AS numerator,
           CAST(coalesce(sum(denominator), 0) AS DOUBLE) AS denominator
    FROM q GROUP BY 1, 2, 3
)
SELECT year, org, metric, numerator, denominator, CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'annual financial' AS frequency FROM y
