-- Care-system statistical and health codes per lookup edition, repeated features removed.
SELECT DISTINCT * FROM (
    SELECT 2022 AS edition, json_extract_string(properties, '$.icb22cd') AS ons_code,
           json_extract_string(properties, '$.icb22cdh') AS health_code
    FROM code_lookups WHERE source = 'icb_2022_workbook'
    UNION ALL
    SELECT 2023, json_extract_string(properties, '$.icb23cd'), json_extract_string(properties, '$.icb23cdh')
    FROM code_lookups WHERE source = 'icb_2023_boundaries'
)
