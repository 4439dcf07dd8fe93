-- State days whose new cases stand three sample deviations above the prior 28 days.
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
), s AS (
  SELECT state, date, new_cases, count(new_cases) OVER w AS n, avg(new_cases) OVER w AS prior_mean, stddev_samp(new_cases) OVER w AS prior_sd
  FROM new WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT state, date, new_cases, prior_mean, prior_sd, (new_cases - prior_mean) / prior_sd AS z
FROM s WHERE n = 28 AND prior_sd <> 0 AND new_cases IS NOT NULL AND (new_cases - prior_mean) / prior_sd >= 3.0 AND new_cases > 0
