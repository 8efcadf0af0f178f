-- Appointments per member, area code and mode, with each mode's share of the member and area total.
WITH g AS (
    SELECT member, coalesce(stp_ons_code, icb_ons_code, stp_code) AS area_code, appt_mode,
           CAST(coalesce(sum(count_of_appointments), 0) AS BIGINT) AS appointments
    FROM appointments
    GROUP BY 1, 2, 3
)
SELECT member, area_code, appt_mode, appointments,
       CASE WHEN sum(appointments) OVER (PARTITION BY member, area_code) <> 0
            THEN appointments / sum(appointments) OVER (PARTITION BY member, area_code) END AS share
FROM g
