-- Each country's share of the global cases and deaths at the six checkpoint days,
-- global totals taken over countries present in both tables.
WITH c AS (
  SELECT country_region AS country, sum(d2020_02_02) AS c_20200202, sum(d2020_05_02) AS c_20200502, sum(d2020_08_02) AS c_20200802, sum(d2020_11_02) AS c_20201102, sum(d2021_02_20) AS c_20210220, sum(d2021_05_02) AS c_20210502 FROM country_cases GROUP BY 1
), d AS (
  SELECT country_region AS country, sum(d2020_02_02) AS d_20200202, sum(d2020_05_02) AS d_20200502, sum(d2020_08_02) AS d_20200802, sum(d2020_11_02) AS d_20201102, sum(d2021_02_20) AS d_20210220, sum(d2021_05_02) AS d_20210502 FROM country_deaths GROUP BY 1
), j AS (
  SELECT * FROM c JOIN d USING (country)
), l AS (
  SELECT DATE '2020-02-02' AS checkpoint, country, c_20200202 AS cases, d_20200202 AS deaths FROM j
  UNION ALL SELECT DATE '2020-05-02' AS checkpoint, country, c_20200502 AS cases, d_20200502 AS deaths FROM j
  UNION ALL SELECT DATE '2020-08-02' AS checkpoint, country, c_20200802 AS cases, d_20200802 AS deaths FROM j
  UNION ALL SELECT DATE '2020-11-02' AS checkpoint, country, c_20201102 AS cases, d_20201102 AS deaths FROM j
  UNION ALL SELECT DATE '2021-02-20' AS checkpoint, country, c_20210220 AS cases, d_20210220 AS deaths FROM j
  UNION ALL SELECT DATE '2021-05-02' AS checkpoint, country, c_20210502 AS cases, d_20210502 AS deaths FROM j
), g AS (
  SELECT checkpoint, sum(cases) AS global_cases, sum(deaths) AS global_deaths FROM l GROUP BY 1
)
SELECT checkpoint, country, CAST(cases AS BIGINT) AS cases, CAST(deaths AS BIGINT) AS deaths,
       CAST(global_cases AS BIGINT) AS global_cases, CAST(global_deaths AS BIGINT) AS global_deaths,
       cases::DOUBLE / NULLIF(global_cases, 0)::DOUBLE * 100 AS case_share_pct,
       deaths::DOUBLE / NULLIF(global_deaths, 0)::DOUBLE * 100 AS death_share_pct
FROM l JOIN g USING (checkpoint)
