-- Waves of state cases: high days merged across fewer than 14 other days.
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
), totals AS (
  SELECT state, date, CAST(sum(cases) AS BIGINT) AS total FROM filled GROUP BY state, date
), weekly AS (
  SELECT t.state, t.date, t.total, b.total AS week_ago, t.total - b.total AS weekly
  FROM totals t LEFT JOIN totals b ON b.state = t.state AND b.date = t.date - 7
), people AS (
  SELECT province_state AS state, CAST(sum(population) AS BIGINT) AS population FROM d GROUP BY 1
), high AS (
  SELECT w.*, p.population, lag(w.date) OVER (PARTITION BY w.state ORDER BY w.date) AS before
  FROM weekly w JOIN people p ON p.state = w.state
  WHERE p.population > 0 AND w.weekly * 100000 >= 200 * p.population
), numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE before IS NULL OR date - before - 1 >= 14) OVER (PARTITION BY state ORDER BY date) AS INTEGER) AS wave FROM high
)
SELECT state, wave, min(date) AS start_date, max(date) AS end_date,
  first(date ORDER BY weekly DESC, date) AS peak_date,
  first(CAST(weekly AS DOUBLE) / population ORDER BY weekly DESC, date) * 100000 AS peak_per_100k,
  last(total ORDER BY date) - first(week_ago ORDER BY date) AS cases
FROM numbered GROUP BY state, wave
