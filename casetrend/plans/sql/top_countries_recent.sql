-- The ten countries with the most new cases in the week ending 2021-05-02.
WITH cc AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS cases
  FROM country_cases UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), cd AS (
  SELECT country_region AS country, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS deaths
  FROM country_deaths UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
), totals AS (
  SELECT coalesce(cc.country, cd.country) AS country, coalesce(cc.date, cd.date) AS date, cc.cases, cd.deaths
  FROM cc FULL JOIN cd ON cc.country = cd.country AND cc.date = cd.date
), r AS (
  SELECT a.country, a.cases - b.cases AS recent_cases, a.deaths - b.deaths AS recent_deaths
  FROM totals a JOIN totals b ON a.country = b.country AND b.date = DATE '2021-04-25'
  WHERE a.date = DATE '2021-05-02' AND a.cases IS NOT NULL AND b.cases IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY recent_cases DESC, country ASC) AS INTEGER) AS rank, country, recent_cases, recent_deaths
FROM r ORDER BY recent_cases DESC, country ASC LIMIT 10
