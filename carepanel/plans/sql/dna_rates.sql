-- Share of booked appointments not attended per member and area code.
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
