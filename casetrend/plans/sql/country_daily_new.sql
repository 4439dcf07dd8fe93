-- Day-over-day change of country totals.
WITH cc AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS cases
  FROM country_cases UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), cd AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS deaths
  FROM country_deaths UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), totals AS (
  SELECT coalesce(cc.country, cd.country) AS country, coalesce(cc.date, cd.date) AS date, cc.cases, cd.deaths
  FROM cc FULL JOIN cd ON cc.country = cd.country AND cc.date = cd.date
), new AS (
  SELECT country, date,
    CASE WHEN date = DATE '2020-01-22' THEN cases ELSE cases - lag(cases) OVER (PARTITION BY country ORDER BY date) END AS new_cases,
    CASE WHEN date = DATE '2020-01-22' THEN deaths ELSE deaths - lag(deaths) OVER (PARTITION BY country ORDER BY date) END AS new_deaths
  FROM totals
)
SELECT * FROM new
