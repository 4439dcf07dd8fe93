-- Rows counted and rows lacking a count, per wide table and day column.
SELECT 'county_cases' AS table_name, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_cells
FROM (SELECT * FROM county_cases WHERE uid IS DISTINCT FROM 'uid') UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
UNION ALL
SELECT 'county_deaths' AS table_name, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_cells
FROM (SELECT * FROM county_deaths WHERE uid IS DISTINCT FROM 'uid') UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
UNION ALL
SELECT 'country_cases' AS table_name, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_cells
FROM country_cases UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
UNION ALL
SELECT 'country_deaths' AS table_name, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_cells
FROM country_deaths UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY 1, 2
