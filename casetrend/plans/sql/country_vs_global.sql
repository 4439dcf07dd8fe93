-- The US and Global rows of the fatality ranking.
WITH c AS (SELECT country_region AS country, CAST(sum(d2021_05_02) AS BIGINT) AS cases FROM country_cases GROUP BY 1),
d AS (SELECT country_region AS country, CAST(sum(d2021_05_02) AS BIGINT) AS deaths FROM country_deaths GROUP BY 1),
j AS (SELECT c.country, cases, deaths FROM c JOIN d ON c.country = d.country),
ranking AS (
  SELECT country, cases, deaths, CAST(round(CAST(CAST(deaths::DOUBLE / NULLIF(cases, 0)::DOUBLE * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS death_case_ratio FROM j
  UNION ALL
  SELECT 'Global', CAST(sum(cases) AS BIGINT), CAST(sum(deaths) AS BIGINT),
         CAST(round(CAST(CAST(sum(deaths)::DOUBLE / NULLIF(sum(cases), 0)::DOUBLE AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) * 100 FROM j
)
SELECT * FROM ranking WHERE country IN ('US', 'Global') ORDER BY death_case_ratio DESC NULLS LAST, country
