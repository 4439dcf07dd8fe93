-- State curves aligned on the first day cases reached 100.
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
), s AS (
  SELECT state, min(date) FILTER (WHERE cases >= 100) AS start FROM totals GROUP BY state
)
SELECT t.state, t.date, CAST(t.date - s.start AS INTEGER) AS day_number, t.cases, t.deaths
FROM totals t JOIN s ON t.state = s.state WHERE t.date >= s.start
