-- Month-end cumulative and new counts per county, state and nation.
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
), filled AS (
SELECT uid, state, date,
  coalesce(cases, last_value(cases IGNORE NULLS) OVER w) AS cases,
  deaths_f AS deaths,
  (cases IS NULL AND last_value(cases IGNORE NULLS) OVER w IS NOT NULL) AS cases_carried,
  (deaths IS NULL AND deaths_f IS NOT NULL) AS deaths_carried
FROM (SELECT *, coalesce(deaths, last_value(deaths IGNORE NULLS) OVER w) AS deaths_f FROM long
      WINDOW w AS (PARTITION BY uid ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WINDOW w AS (PARTITION BY uid ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ends AS (
  SELECT max(date) AS date, CAST(date_trunc('month', date) AS DATE) AS month FROM filled GROUP BY 2
), units AS (
  SELECT 'county' AS level, state, uid, month, cases, deaths FROM filled JOIN ends USING (date)
  UNION ALL
  SELECT 'state', state, NULL, month, CAST(sum(cases) AS BIGINT), CAST(sum(deaths) AS BIGINT) FROM filled JOIN ends USING (date) GROUP BY state, month
  UNION ALL
  SELECT 'nation', NULL, NULL, month, CAST(sum(cases) AS BIGINT), CAST(sum(deaths) AS BIGINT) FROM filled JOIN ends USING (date) GROUP BY month
)
SELECT level, state, uid, month, cases, deaths,
  CASE WHEN month = DATE '2020-01-01' THEN cases ELSE cases - lag(cases) OVER w END AS new_cases,
  CASE WHEN month = DATE '2020-01-01' THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths
FROM units WINDOW w AS (PARTITION BY level, state, uid ORDER BY month)
