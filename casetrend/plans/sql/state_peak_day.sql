-- Day of the highest seven-day mean of new cases and of new deaths per state.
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
), totals AS (
  SELECT state, date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM long GROUP BY state, date
), new AS (
  SELECT state, date,
    CASE WHEN date = DATE '2020-01-22' THEN cases ELSE cases - lag(cases) OVER (PARTITION BY state ORDER BY date) END AS new_cases,
    CASE WHEN date = DATE '2020-01-22' THEN deaths ELSE deaths - lag(deaths) OVER (PARTITION BY state ORDER BY date) END AS new_deaths
  FROM totals
), avg7 AS (
  SELECT state, date,
    CASE WHEN count(new_cases) OVER w = 7 THEN avg(new_cases) OVER w END AS c,
    CASE WHEN count(new_deaths) OVER w = 7 THEN avg(new_deaths) OVER w END AS d
  FROM new
  WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
), pc AS (
  SELECT state, date, c, row_number() OVER (PARTITION BY state ORDER BY c DESC, date ASC) AS rn FROM avg7 WHERE c IS NOT NULL
), pd AS (
  SELECT state, date, d, row_number() OVER (PARTITION BY state ORDER BY d DESC, date ASC) AS rn FROM avg7 WHERE d IS NOT NULL
), states AS (SELECT DISTINCT state FROM avg7)
SELECT s.state, pc.date AS peak_cases_date, pc.c AS peak_avg_new_cases, pd.date AS peak_deaths_date, pd.d AS peak_avg_new_deaths
FROM states s LEFT JOIN pc ON s.state = pc.state AND pc.rn = 1 LEFT JOIN pd ON s.state = pd.state AND pd.rn = 1
