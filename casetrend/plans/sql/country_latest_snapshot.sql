-- Per country, the latest non-NULL daily total of cases and of deaths with its day.
WITH cc AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS cases
  FROM country_cases UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), cd AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS deaths
  FROM country_deaths UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), totals AS (
  SELECT coalesce(cc.country, cd.country) AS country, coalesce(cc.date, cd.date) AS date, cc.cases, cd.deaths
  FROM cc FULL JOIN cd ON cc.country = cd.country AND cc.date = cd.date
)
SELECT country, arg_max(cases, date) FILTER (WHERE cases IS NOT NULL) AS cases,
       max(date) FILTER (WHERE cases IS NOT NULL) AS cases_date,
       arg_max(deaths, date) FILTER (WHERE deaths IS NOT NULL) AS deaths,
       max(date) FILTER (WHERE deaths IS NOT NULL) AS deaths_date
FROM totals GROUP BY country
