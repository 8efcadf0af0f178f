-- Every period label used by the inputs with its year and month, or quarter.
WITH labels AS (
    SELECT DISTINCT label FROM (
        SELECT date AS label FROM sickness_rows
        UNION ALL SELECT monthyr FROM rtt_extract UNION ALL SELECT period FROM rtt_extract
        UNION ALL SELECT appointment_date FROM appointments UNION ALL SELECT member FROM appointments
        UNION ALL SELECT extract_date FROM patient_lists
    )
), t AS (
    SELECT label, trim(label) AS s FROM labels
), p AS (
    SELECT label,
        CASE
            WHEN regexp_matches(s, '^Q[1-4] [0-9]{4}$') THEN [CAST(substr(s, 4, 4) AS INTEGER), NULL, CAST(substr(s, 2, 1) AS INTEGER)]
            WHEN regexp_matches(s, '^[0-9]{4}-[A-Za-z]+$') AND coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '-([A-Za-z]+)$', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '-([A-Za-z]+)$', 1))), 0)) IS NOT NULL
                THEN [CAST(substr(s, 1, 4) AS INTEGER), coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '-([A-Za-z]+)$', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '-([A-Za-z]+)$', 1))), 0)), NULL]
            WHEN regexp_matches(s, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                 AND CAST(regexp_extract(s, '/([0-9]{1,2})/', 1) AS INTEGER) BETWEEN 1 AND 12
                THEN [CAST(regexp_extract(s, '([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(s, '/([0-9]{1,2})/', 1) AS INTEGER), NULL]
            WHEN regexp_matches(s, '^[A-Za-z]+[0-9]{2}$') AND coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^([A-Za-z]+)', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^([A-Za-z]+)', 1))), 0)) IS NOT NULL
                THEN [2000 + CAST(regexp_extract(s, '([0-9]{2})$', 1) AS INTEGER), coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^([A-Za-z]+)', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^([A-Za-z]+)', 1))), 0)), NULL]
            WHEN regexp_matches(s, '^RTT-[A-Za-z]+-[0-9]{4}$') AND coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^RTT-([A-Za-z]+)-', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^RTT-([A-Za-z]+)-', 1))), 0)) IS NOT NULL
                THEN [CAST(regexp_extract(s, '([0-9]{4})$', 1) AS INTEGER), coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^RTT-([A-Za-z]+)-', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^RTT-([A-Za-z]+)-', 1))), 0)), NULL]
            WHEN regexp_matches(s, '^[0-9]{1,2}[A-Za-z]+[0-9]{4}$') AND coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^[0-9]+([A-Za-z]+)', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^[0-9]+([A-Za-z]+)', 1))), 0)) IS NOT NULL
                THEN [CAST(regexp_extract(s, '([0-9]{4})$', 1) AS INTEGER), coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^[0-9]+([A-Za-z]+)', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^[0-9]+([A-Za-z]+)', 1))), 0)), NULL]
            WHEN regexp_matches(s, '^[A-Za-z]+_[0-9]{2}\.csv$') AND coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^([A-Za-z]+)_', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^([A-Za-z]+)_', 1))), 0)) IS NOT NULL
                THEN [2000 + CAST(regexp_extract(s, '_([0-9]{2})\.', 1) AS INTEGER), coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^([A-Za-z]+)_', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^([A-Za-z]+)_', 1))), 0)), NULL]
            WHEN regexp_matches(s, '^[A-Za-z]+ [0-9]{4}$') AND coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^([A-Za-z]+) ', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^([A-Za-z]+) ', 1))), 0)) IS NOT NULL
                THEN [CAST(regexp_extract(s, '([0-9]{4})$', 1) AS INTEGER), coalesce(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(s, '^([A-Za-z]+) ', 1))), 0), nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s, '^([A-Za-z]+) ', 1))), 0)), NULL]
            WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND CAST(substr(s, 6, 2) AS INTEGER) BETWEEN 1 AND 12
                THEN [CAST(substr(s, 1, 4) AS INTEGER), CAST(substr(s, 6, 2) AS INTEGER), NULL]
        END AS ymq
    FROM t
)
SELECT label, CAST(ymq[1] AS INTEGER) AS year, CAST(ymq[2] AS INTEGER) AS month, CAST(ymq[3] AS INTEGER) AS quarter FROM p
