-- First day with a case and with a death for each state and each country.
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
), cc AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS cases
  FROM country_cases UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), cd AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS deaths
  FROM country_deaths UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), ctotals AS (
  SELECT coalesce(cc.country, cd.country) AS country, coalesce(cc.date, cd.date) AS date, cc.cases, cd.deaths
  FROM cc FULL JOIN cd ON cc.country = cd.country AND cc.date = cd.date
)
SELECT 'state' AS level, state AS name, min(date) FILTER (WHERE cases > 0) AS first_case_date,
       min(date) FILTER (WHERE deaths > 0) AS first_death_date FROM totals GROUP BY state
UNION ALL
SELECT 'country', country, min(date) FILTER (WHERE cases > 0), min(date) FILTER (WHERE deaths > 0) FROM ctotals GROUP BY country
