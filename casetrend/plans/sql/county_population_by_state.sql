-- Per state: distinct counties, population and counties lacking population.
WITH d AS (SELECT DISTINCT * FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid')
SELECT province_state AS state, count(DISTINCT uid) AS counties, CAST(sum(population) AS BIGINT) AS population,
       count(*) FILTER (WHERE coalesce(population, 0) = 0) AS zero_pop_counties
FROM d GROUP BY 1
