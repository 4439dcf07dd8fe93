-- Day-over-day change per county; the first day keeps its value.
WITH c AS (
  SELECT DISTINCT * FROM county_cases WHERE uid IS NOT NULL AND uid <> 'uid'
), d AS (
  SELECT DISTINCT * FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid'
), cl AS (
  SELECT uid, province_state AS state, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(v AS BIGINT) AS cases
  FROM c UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), dl AS (
  SELECT uid, province_state AS state, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(v AS BIGINT) AS deaths
  FROM d UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), long AS (
  SELECT coalesce(cl.uid, dl.uid) AS uid, coalesce(cl.state, dl.state) AS state,
         coalesce(cl.date, dl.date) AS date, cl.cases, dl.deaths
  FROM cl FULL JOIN dl ON cl.uid = dl.uid AND cl.date = dl.date
)
SELECT uid, state, date,
  CASE WHEN date = DATE '2020-01-22' THEN cases ELSE cases - lag(cases) OVER (PARTITION BY uid ORDER BY date) END AS new_cases,
  CASE WHEN date = DATE '2020-01-22' THEN deaths ELSE deaths - lag(deaths) OVER (PARTITION BY uid ORDER BY date) END AS new_deaths
FROM long
