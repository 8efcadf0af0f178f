-- Share of booked appointments missed per month and area, with the area's current health code.
WITH dna AS (
WITH a AS (
    SELECT member, coalesce(stp_ons_code, icb_ons_code, stp_code) AS area_code,
           coalesce(appt_status, appointment_status) AS status, count_of_appointments AS c
    FROM appointments
), g AS (
    SELECT member, area_code,
           CAST(coalesce(sum(c) FILTER (WHERE status = 'DNA'), 0) AS DOUBLE) AS numerator,
           CAST(coalesce(sum(c), 0) AS DOUBLE) AS denominator
    FROM a WHERE status IN ('Attended', 'DNA')
    GROUP BY 1, 2
)
SELECT member, area_code, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator END AS value
FROM g
), p AS (
    SELECT json_extract_string(properties, '$.icb23cd') AS c23, json_extract_string(properties, '$.icb23cdh') AS h23,
           json_extract_string(properties, '$.icb22cd') AS c22, json_extract_string(properties, '$.icb22cdh') AS h22
    FROM code_lookups
)
SELECT CAST(2000 + CAST(substr(member, 5, 2) AS INTEGER) AS INTEGER) AS year,
       CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(member, 1, 3)) AS INTEGER) AS month,
       area_code AS source_code,
       CASE WHEN starts_with(area_code, 'E') THEN coalesce((SELECT max(h23) FROM p WHERE c23 = area_code),
            (SELECT max(h22) FROM p WHERE c22 = area_code), area_code) ELSE area_code END AS org,
       numerator, denominator, value
FROM dna WHERE starts_with(area_code, 'E') OR starts_with(area_code, 'Q')
