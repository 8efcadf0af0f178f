-- Persons per 2021 English small area, summed over sex.
WITH o AS (
    SELECT from_json(dimensions, '[{"dimension_id":"VARCHAR","option":"VARCHAR","option_id":"VARCHAR"}]')[1].option_id
               AS lsoa21cd, observation
    FROM census_observations
)
SELECT 2021 AS year, lsoa21cd, CAST(sum(observation) AS BIGINT) AS population
FROM o WHERE starts_with(lsoa21cd, 'E')
GROUP BY lsoa21cd
