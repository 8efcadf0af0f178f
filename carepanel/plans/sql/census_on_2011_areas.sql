-- 2021 census persons shared equally among each 2021 area's 2011 areas, summed per 2011 area.
WITH o AS (
    SELECT from_json(dimensions, '[{"dimension_id":"VARCHAR","option":"VARCHAR","option_id":"VARCHAR"}]')[1].option_id
               AS lsoa21cd, observation
    FROM census_observations
), c AS (
    SELECT lsoa21cd, sum(observation) AS population FROM o WHERE starts_with(lsoa21cd, 'E') GROUP BY 1
), e AS (
    SELECT DISTINCT lsoa11cd, lsoa21cd FROM lsoa_editions
), n AS (
    SELECT lsoa21cd, count(*) AS k FROM e GROUP BY 1
)
SELECT 2021 AS year, e.lsoa11cd, sum(c.population / n.k) AS population
FROM e JOIN n USING (lsoa21cd) JOIN c USING (lsoa21cd)
GROUP BY e.lsoa11cd
