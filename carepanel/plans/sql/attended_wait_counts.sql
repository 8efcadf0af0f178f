-- Attended appointments per member, area code and booking delay; NULL when any summed count is NULL.
SELECT member,
       coalesce(stp_ons_code, icb_ons_code, stp_code) AS area_code,
       time_between_book_and_appt,
       CAST(CASE WHEN count(*) = count(count_of_appointments) THEN sum(count_of_appointments) END AS BIGINT)
           AS count_of_appointments
FROM appointments
WHERE coalesce(appt_status, appointment_status) = 'Attended'
GROUP BY 1, 2, 3
