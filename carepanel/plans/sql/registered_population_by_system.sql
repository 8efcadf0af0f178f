-- Quarterly registered population per care system from one list month per quarter.
WITH p AS (
    WITH typed AS (
        SELECT file_name, bool_or(org_type IS NOT NULL) AS t FROM patient_lists GROUP BY file_name
    ), kept AS (
        SELECT p.* FROM patient_lists p JOIN typed USING (file_name)
        WHERE age = 'ALL' AND sex = 'ALL' AND (NOT t OR coalesce(org_type IN ('CCG', 'ICB'), false))
    )
    SELECT TRY_CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year,
           CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                regexp_extract(lower(file_name), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)', 1)), 0) AS INTEGER)
               AS month,
           coalesce(ccg_code, nhse_ccg_code, org_code) AS org,
           CAST(CASE WHEN count(*) = count(coalesce(number_of_patients, total_all))
                     THEN sum(coalesce(number_of_patients, total_all)) END AS BIGINT) AS denominator
    FROM kept
    GROUP BY 1, 2, 3
), valid AS (
    SELECT DISTINCT code FROM (
        SELECT json_extract_string(properties, '$.icb22cdh') AS code FROM code_lookups
        UNION ALL SELECT json_extract_string(properties, '$.icb23cdh') FROM code_lookups
    ) WHERE code IS NOT NULL
), ccg AS (
    SELECT DISTINCT trim(regexp_extract(tr, '<td[^>]*>(.*?)</td>.*', 1)) AS ccg_code,
           trim(regexp_replace(regexp_extract_all(tr, '<td[^>]*>(.*?)</td>', 1)[3], '<[^>]*>', '', 'g')) AS icb_code
    FROM (
        SELECT unnest(regexp_extract_all(regexp_extract(html, '(?s)<tbody[^>]*>(.*?)</tbody>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1)) AS tr
        FROM web_pages WHERE ends_with(page_url, 'ccg-to-icb')
    ) WHERE len(regexp_extract_all(tr, '<td[^>]*>(.*?)</td>', 1)) = 4
), mapping AS (
    SELECT code AS org, code AS target FROM valid
    UNION ALL SELECT ccg_code, icb_code FROM ccg WHERE ccg_code NOT IN (SELECT code FROM valid)
), pop AS (
    SELECT CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS year, CAST(((month - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter, mapping.target AS org, CAST(sum(p.denominator) AS DOUBLE) AS population
    FROM p JOIN mapping USING (org)
    WHERE p.month IN (1, 4, 7, 10) AND p.org IS NOT NULL AND p.org <> 'UNKNOWN'
    GROUP BY 1, 2, 3
)
SELECT year, quarter, org, population FROM pop
