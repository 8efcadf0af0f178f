-- All-age, all-sex registered patients per year, month and organisation code.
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
