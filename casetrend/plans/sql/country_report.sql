-- Checkpoint deaths and cases per country with the latest ratio.
WITH d AS (SELECT country_region AS country, CAST(sum(d2020_02_02) AS BIGINT) AS deaths_20200202, CAST(sum(d2020_05_02) AS BIGINT) AS deaths_20200502, CAST(sum(d2020_08_02) AS BIGINT) AS deaths_20200802, CAST(sum(d2020_11_02) AS BIGINT) AS deaths_20201102, CAST(sum(d2021_02_20) AS BIGINT) AS deaths_20210220, CAST(sum(d2021_05_02) AS BIGINT) AS deaths_20210502 FROM country_deaths GROUP BY 1), c AS (SELECT country_region AS country, CAST(sum(d2020_02_02) AS BIGINT) AS cases_20200202, CAST(sum(d2020_05_02) AS BIGINT) AS cases_20200502, CAST(sum(d2020_08_02) AS BIGINT) AS cases_20200802, CAST(sum(d2020_11_02) AS BIGINT) AS cases_20201102, CAST(sum(d2021_02_20) AS BIGINT) AS cases_20210220, CAST(sum(d2021_05_02) AS BIGINT) AS cases_20210502 FROM country_cases GROUP BY 1)
SELECT deaths_20200202, deaths_20200502, deaths_20200802, deaths_20201102, deaths_20210220, deaths_20210502, c.country,
       cases_20200202, cases_20200502, cases_20200802, cases_20201102, cases_20210220, cases_20210502,
       CAST(round(CAST(CAST(deaths_20210502::DOUBLE / NULLIF(cases_20210502, 0)::DOUBLE * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS death_case_ratio
FROM d JOIN c ON d.country = c.country
ORDER BY cases_20210502 DESC NULLS LAST, country
