-- Deaths per country at the six checkpoint days.
SELECT country_region AS country, CAST(sum(d2020_02_02) AS BIGINT) AS deaths_20200202, CAST(sum(d2020_05_02) AS BIGINT) AS deaths_20200502, CAST(sum(d2020_08_02) AS BIGINT) AS deaths_20200802, CAST(sum(d2020_11_02) AS BIGINT) AS deaths_20201102, CAST(sum(d2021_02_20) AS BIGINT) AS deaths_20210220, CAST(sum(d2021_05_02) AS BIGINT) AS deaths_20210502 FROM country_deaths GROUP BY 1
ORDER BY deaths_20210502 DESC NULLS LAST, country
