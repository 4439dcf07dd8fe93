-- Rank of each country by cases at each checkpoint.
WITH c AS (SELECT country_region AS country, CAST(sum(d2020_02_02) AS BIGINT) AS cases_20200202, CAST(sum(d2020_05_02) AS BIGINT) AS cases_20200502, CAST(sum(d2020_08_02) AS BIGINT) AS cases_20200802, CAST(sum(d2020_11_02) AS BIGINT) AS cases_20201102, CAST(sum(d2021_02_20) AS BIGINT) AS cases_20210220, CAST(sum(d2021_05_02) AS BIGINT) AS cases_20210502 FROM country_cases GROUP BY 1), l AS (
SELECT DATE '2020-02-02' AS checkpoint, country, cases_20200202 AS cases FROM c WHERE cases_20200202 IS NOT NULL
UNION ALL
SELECT DATE '2020-05-02' AS checkpoint, country, cases_20200502 AS cases FROM c WHERE cases_20200502 IS NOT NULL
UNION ALL
SELECT DATE '2020-08-02' AS checkpoint, country, cases_20200802 AS cases FROM c WHERE cases_20200802 IS NOT NULL
UNION ALL
SELECT DATE '2020-11-02' AS checkpoint, country, cases_20201102 AS cases FROM c WHERE cases_20201102 IS NOT NULL
UNION ALL
SELECT DATE '2021-02-20' AS checkpoint, country, cases_20210220 AS cases FROM c WHERE cases_20210220 IS NOT NULL
UNION ALL
SELECT DATE '2021-05-02' AS checkpoint, country, cases_20210502 AS cases FROM c WHERE cases_20210502 IS NOT NULL
)
SELECT checkpoint, country, cases, CAST(rank() OVER (PARTITION BY checkpoint ORDER BY cases DESC) AS INTEGER) AS rank FROM l
