-- Distinct statistical-to-health care-system code pairs of both editions, complete pairs only.
SELECT DISTINCT ons_code, health_code FROM (
    SELECT json_extract_string(properties, '$.icb22cd') AS ons_code,
           json_extract_string(properties, '$.icb22cdh') AS health_code
    FROM code_lookups WHERE source = 'icb_2022_workbook'
    UNION ALL
    SELECT json_extract_string(properties, '$.icb23cd'), json_extract_string(properties, '$.icb23cdh')
    FROM code_lookups WHERE source = 'icb_2023_boundaries'
)
WHERE ons_code IS NOT NULL AND health_code IS NOT NULL
