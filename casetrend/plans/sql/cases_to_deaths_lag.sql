-- Per state, the lag at which the seven-day mean of deaths best follows that of cases.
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
), a AS (
  SELECT state, date,
    CASE WHEN count(new_cases) OVER w = 7 THEN avg(new_cases) OVER w END AS x,
    CASE WHEN count(new_deaths) OVER w = 7 THEN avg(new_deaths) OVER w END AS y
  FROM new WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
), lags AS (SELECT range AS lag FROM range(0, 29)), p AS (
  SELECT a.state, l.lag, count(*) AS pairs, corr(a.x, b.y) AS r, min(a.x) = max(a.x) AS cx, min(b.y) = max(b.y) AS cy
  FROM a JOIN lags l ON TRUE JOIN a b ON a.state = b.state AND b.date = a.date + CAST(l.lag AS INTEGER)
  WHERE a.x IS NOT NULL AND b.y IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT state, lag, r, pairs, row_number() OVER (PARTITION BY state ORDER BY r DESC, lag ASC) AS rn
  FROM p WHERE pairs >= 10 AND NOT cx AND NOT cy
)
SELECT s.state, CAST(b.lag AS INTEGER) AS best_lag, b.r AS correlation, b.pairs
FROM (SELECT DISTINCT state FROM a) s LEFT JOIN best b ON s.state = b.state AND b.rn = 1
