-- Worldwide sums per day and the unrounded deaths-per-case percentage.
WITH cc AS (
  SELECT CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS cases
  FROM country_cases UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1
), cd AS (
  SELECT CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(sum(v) AS BIGINT) AS deaths
  FROM country_deaths UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1
)
SELECT coalesce(cc.date, cd.date) AS date, cases, deaths,
       deaths::DOUBLE / NULLIF(cases, 0)::DOUBLE * 100 AS death_case_ratio
FROM cc FULL JOIN cd ON cc.date = cd.date
