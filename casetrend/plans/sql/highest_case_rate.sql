-- The state with the highest confirmed_over_pop; ties to the smallest name.
WITH rates AS (
WITH c AS (
  SELECT row_number() OVER () AS rid, * FROM county_cases WHERE uid IS DISTINCT FROM 'uid'
), cl AS (
  SELECT rid, arg_max(v, k) AS latest
  FROM (FROM c UNPIVOT (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))))
  GROUP BY rid
), d AS (
  SELECT row_number() OVER () AS rid, * FROM county_deaths WHERE uid IS DISTINCT FROM 'uid'
), dl AS (
  SELECT rid, arg_max(v, k) AS latest
  FROM (FROM d UNPIVOT (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))))
  GROUP BY rid
), cs AS (
  SELECT c.province_state AS state, CAST(sum(cl.latest) AS BIGINT) AS total_confirmed
  FROM c LEFT JOIN cl USING (rid) GROUP BY 1
), ds AS (
  SELECT d.province_state AS state, CAST(sum(dl.latest) AS BIGINT) AS total_deaths,
         CAST(sum(d.population) AS BIGINT) AS total_pop
  FROM d LEFT JOIN dl USING (rid) GROUP BY 1
)
SELECT cs.state, total_confirmed, total_deaths, total_pop,
       total_confirmed::DOUBLE / NULLIF(total_pop, 0)::DOUBLE * 100 AS confirmed_over_pop,
       total_deaths::DOUBLE / NULLIF(total_pop, 0)::DOUBLE * 100 AS deaths_over_pop,
       total_deaths::DOUBLE / NULLIF(total_confirmed, 0)::DOUBLE * 100 AS deaths_over_confirmed
FROM cs JOIN ds ON cs.state = ds.state
)
SELECT state, confirmed_over_pop FROM rates WHERE confirmed_over_pop IS NOT NULL
ORDER BY confirmed_over_pop DESC, state ASC LIMIT 1
