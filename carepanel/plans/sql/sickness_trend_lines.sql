-- Least-squares line of each organisation's monthly sickness rate on months since April 2016, one month ahead.
WITH s AS (
    WITH r AS (
        SELECT upper(trim(org_code)) AS org, release, org_type,
               fte_days_sick AS s, fte_days_available AS a,
               CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[A-Za-z]{3}$') THEN TRY_CAST(substr(trim(date), 1, 4) AS INTEGER)
                    ELSE TRY_CAST(regexp_extract(trim(date), '([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) END AS year,
               CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[A-Za-z]{3}$')
                    THEN CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(substr(trim(date), 6, 3))), 0) AS INTEGER)
                    ELSE TRY_CAST(regexp_extract(trim(date), '([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) END AS month
        FROM sickness_rows
    ), u AS (
        SELECT *, bool_or(release = 'monthly') OVER (PARTITION BY org, year, month) AS has_monthly FROM r
    ), series AS (
        SELECT org, year, month,
               CASE WHEN min(org_type) = max(org_type) THEN min(org_type) END AS org_type,
               CASE WHEN count(*) = count(s) THEN sum(s) END AS fte_sick_days,
               CASE WHEN count(*) = count(a) THEN sum(a) END AS fte_available_days
        FROM u WHERE release = 'monthly' OR NOT has_monthly
        GROUP BY org, year, month
    )
    SELECT org, year, month, org_type, fte_sick_days, fte_available_days,
           CASE WHEN fte_available_days <> 0 THEN fte_sick_days / fte_available_days END AS sickness_rate
    FROM series
), p AS (
    SELECT org, (year - 2016) * 12 + (month - 4) AS t, sickness_rate AS y FROM s WHERE sickness_rate IS NOT NULL
), g AS (
    SELECT org, count(*) AS n_months, count(DISTINCT t) AS nt, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
           max(t) AS last_t
    FROM p GROUP BY org
)
SELECT org, CAST(n_months AS BIGINT) AS n_months, slope, intercept, CAST(last_t AS INTEGER) AS last_t,
       intercept + slope * (last_t + 1) AS forecast
FROM g WHERE nt >= 2
