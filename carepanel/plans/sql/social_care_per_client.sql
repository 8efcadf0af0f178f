-- Sheet 'T1' of valid social-care workbooks to gross expenditure per long-term client per council and age band.
WITH sc AS (
    SELECT * FROM sheet_cells WHERE contains(path, 'social-care')
), valid AS (
    SELECT path, TRY_CAST(regexp_extract(path, '([0-9]{4})', 1) AS INTEGER) AS year FROM sc
    GROUP BY path HAVING bool_or(sheet = 'T1')
), t1 AS (
    SELECT sc.*, valid.year FROM sc JOIN valid USING (path) WHERE sheet = 'T1'
), hdr AS (
    SELECT path, min(row) AS h FROM t1 WHERE text IN ('Geography code', 'Local Authority code and description') GROUP BY path
), c AS (
    SELECT t1.*, hdr.h FROM t1 JOIN hdr USING (path) WHERE row >= h
), rl AS (
    SELECT path, row, max(text) FILTER (WHERE col = 1) AS org_code, max(text) FILTER (WHERE col = 4) AS region
    FROM c GROUP BY 1, 2
), d AS (
    SELECT c.path, c.year, c.number,
           coalesce(nullif(trim(rl.org_code), ''), rl.region) AS org,
           (SELECT x.text FROM c x WHERE x.path = c.path AND x.row = c.h AND x.col <= c.col ORDER BY x.col DESC LIMIT 1)
               AS measure,
           (SELECT x.text FROM c x WHERE x.path = c.path AND x.row = c.h + 1 AND x.col = c.col) AS age_band
    FROM c JOIN rl USING (path, row) WHERE c.row > c.h + 1 AND c.col > 5
), g AS (
    SELECT year, org, age_band,
           CASE WHEN count(*) FILTER (WHERE measure = 'Gross Total Expenditure') > 0
                 AND count(*) FILTER (WHERE measure = 'Gross Total Expenditure' AND number IS NULL) = 0
                THEN sum(number) FILTER (WHERE measure = 'Gross Total Expenditure') END AS numerator,
           CASE WHEN count(*) FILTER (WHERE measure = 'Long Term Support during the year') > 0
                 AND count(*) FILTER (WHERE measure = 'Long Term Support during the year' AND number IS NULL) = 0
                THEN sum(number) FILTER (WHERE measure = 'Long Term Support during the year') END AS denominator
    FROM d
    WHERE starts_with(org, 'E') AND NOT starts_with(org, 'E92') AND NOT starts_with(org, 'E12')
      AND measure IN ('Gross Total Expenditure', 'Long Term Support during the year')
    GROUP BY 1, 2, 3
)
SELECT year, org, 'Gross expenditure per long-term client - ' || age_band AS metric,
       CAST(numerator AS DOUBLE) AS numerator, CAST(denominator AS DOUBLE) AS denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'annual financial' AS frequency
FROM g
