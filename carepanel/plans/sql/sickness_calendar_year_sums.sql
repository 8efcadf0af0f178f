-- Calendar-year sums of sickness days lost and available per organisation.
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
, y AS (
    SELECT year, org, CAST(coalesce(sum(fte_sick_days), 0) AS DOUBLE) AS numerator,
           CAST(coalesce(sum(fte_available_days), 0) AS DOUBLE) AS denominator
    FROM series GROUP BY 1, 2
)
SELECT year, org, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator END AS value, 'annual calendar' AS frequency
FROM y
