-- Growth between consecutive checkpoints per country.
WITH c AS (SELECT country_region AS country, CAST(sum(d2020_02_02) AS BIGINT) AS cases_20200202, CAST(sum(d2020_05_02) AS BIGINT) AS cases_20200502, CAST(sum(d2020_08_02) AS BIGINT) AS cases_20200802, CAST(sum(d2020_11_02) AS BIGINT) AS cases_20201102, CAST(sum(d2021_02_20) AS BIGINT) AS cases_20210220, CAST(sum(d2021_05_02) AS BIGINT) AS cases_20210502 FROM country_cases GROUP BY 1), d AS (SELECT country_region AS country, CAST(sum(d2020_02_02) AS BIGINT) AS deaths_20200202, CAST(sum(d2020_05_02) AS BIGINT) AS deaths_20200502, CAST(sum(d2020_08_02) AS BIGINT) AS deaths_20200802, CAST(sum(d2020_11_02) AS BIGINT) AS deaths_20201102, CAST(sum(d2021_02_20) AS BIGINT) AS deaths_20210220, CAST(sum(d2021_05_02) AS BIGINT) AS deaths_20210502 FROM country_deaths GROUP BY 1)
SELECT coalesce(c.country, d.country) AS country, DATE '2020-02-02' AS from_date, DATE '2020-05-02' AS to_date,
  c.cases_20200502 - c.cases_20200202 AS cases_growth, (c.cases_20200502 - c.cases_20200202)::DOUBLE / NULLIF(c.cases_20200202, 0)::DOUBLE * 100 AS cases_growth_pct,
  d.deaths_20200502 - d.deaths_20200202 AS deaths_growth, (d.deaths_20200502 - d.deaths_20200202)::DOUBLE / NULLIF(d.deaths_20200202, 0)::DOUBLE * 100 AS deaths_growth_pct
FROM c FULL JOIN d ON c.country = d.country
UNION ALL
SELECT coalesce(c.country, d.country) AS country, DATE '2020-05-02' AS from_date, DATE '2020-08-02' AS to_date,
  c.cases_20200802 - c.cases_20200502 AS cases_growth, (c.cases_20200802 - c.cases_20200502)::DOUBLE / NULLIF(c.cases_20200502, 0)::DOUBLE * 100 AS cases_growth_pct,
  d.deaths_20200802 - d.deaths_20200502 AS deaths_growth, (d.deaths_20200802 - d.deaths_20200502)::DOUBLE / NULLIF(d.deaths_20200502, 0)::DOUBLE * 100 AS deaths_growth_pct
FROM c FULL JOIN d ON c.country = d.country
UNION ALL
SELECT coalesce(c.country, d.country) AS country, DATE '2020-08-02' AS from_date, DATE '2020-11-02' AS to_date,
  c.cases_20201102 - c.cases_20200802 AS cases_growth, (c.cases_20201102 - c.cases_20200802)::DOUBLE / NULLIF(c.cases_20200802, 0)::DOUBLE * 100 AS cases_growth_pct,
  d.deaths_20201102 - d.deaths_20200802 AS deaths_growth, (d.deaths_20201102 - d.deaths_20200802)::DOUBLE / NULLIF(d.deaths_20200802, 0)::DOUBLE * 100 AS deaths_growth_pct
FROM c FULL JOIN d ON c.country = d.country
UNION ALL
SELECT coalesce(c.country, d.country) AS country, DATE '2020-11-02' AS from_date, DATE '2021-02-20' AS to_date,
  c.cases_20210220 - c.cases_20201102 AS cases_growth, (c.cases_20210220 - c.cases_20201102)::DOUBLE / NULLIF(c.cases_20201102, 0)::DOUBLE * 100 AS cases_growth_pct,
  d.deaths_20210220 - d.deaths_20201102 AS deaths_growth, (d.deaths_20210220 - d.deaths_20201102)::DOUBLE / NULLIF(d.deaths_20201102, 0)::DOUBLE * 100 AS deaths_growth_pct
FROM c FULL JOIN d ON c.country = d.country
UNION ALL
SELECT coalesce(c.country, d.country) AS country, DATE '2021-02-20' AS from_date, DATE '2021-05-02' AS to_date,
  c.cases_20210502 - c.cases_20210220 AS cases_growth, (c.cases_20210502 - c.cases_20210220)::DOUBLE / NULLIF(c.cases_20210220, 0)::DOUBLE * 100 AS cases_growth_pct,
  d.deaths_20210502 - d.deaths_20210220 AS deaths_growth, (d.deaths_20210502 - d.deaths_20210220)::DOUBLE / NULLIF(d.deaths_20210220, 0)::DOUBLE * 100 AS deaths_growth_pct
FROM c FULL JOIN d ON c.country = d.country
