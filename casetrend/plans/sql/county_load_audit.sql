-- Validation counts for each county table.
WITH county_cases_b AS (SELECT row_number() OVER () AS rid, * FROM county_cases WHERE uid IS DISTINCT FROM 'uid'),
county_cases_l AS (SELECT rid, k, v FROM county_cases_b UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))),
county_cases_a AS (SELECT rid, count(v) AS n_present, arg_max(v, k) FILTER (WHERE v IS NOT NULL) AS latest, max(v) AS max_present,
                 max(CASE WHEN k = 'd2021_05_02' THEN 1 END) IS NOT NULL AND max(CASE WHEN k = 'd2021_05_02' THEN v END) IS NULL AS _x,
                 arg_max(v, k) AS last_any, max(k) AS last_k,
                 max(v) FILTER (WHERE k = (SELECT max(k) FROM county_cases_l)) AS last_cell
          FROM county_cases_l GROUP BY rid),
county_deaths_b AS (SELECT row_number() OVER () AS rid, * FROM county_deaths WHERE uid IS DISTINCT FROM 'uid'),
county_deaths_l AS (SELECT rid, k, v FROM county_deaths_b UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))),
county_deaths_a AS (SELECT rid, count(v) AS n_present, arg_max(v, k) FILTER (WHERE v IS NOT NULL) AS latest, max(v) AS max_present,
                 max(CASE WHEN k = 'd2021_05_02' THEN 1 END) IS NOT NULL AND max(CASE WHEN k = 'd2021_05_02' THEN v END) IS NULL AS _x,
                 arg_max(v, k) AS last_any, max(k) AS last_k,
                 max(v) FILTER (WHERE k = (SELECT max(k) FROM county_deaths_l)) AS last_cell
          FROM county_deaths_l GROUP BY rid)
SELECT 'county_cases' AS table_name,
  (SELECT count(*) FROM county_cases) AS rows,
  (SELECT count(*) FROM county_cases WHERE uid IS NOT DISTINCT FROM 'uid') AS header_rows,
  (SELECT count(*) FROM county_cases WHERE uid IS DISTINCT FROM 'uid') - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_cases WHERE uid IS DISTINCT FROM 'uid')) AS repeated_rows,
  (SELECT count(*) FROM county_cases WHERE uid IS NULL) AS null_uid,
  (SELECT count(*) FROM county_cases_a WHERE n_present = 0) AS no_count,
  (SELECT count(*) FROM county_cases_a WHERE last_cell IS NULL AND n_present > 0) AS trailing_blank,
  (SELECT count(*) FROM county_cases_a WHERE latest < max_present) AS falling
UNION ALL
SELECT 'county_deaths' AS table_name,
  (SELECT count(*) FROM county_deaths) AS rows,
  (SELECT count(*) FROM county_deaths WHERE uid IS NOT DISTINCT FROM 'uid') AS header_rows,
  (SELECT count(*) FROM county_deaths WHERE uid IS DISTINCT FROM 'uid') - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_deaths WHERE uid IS DISTINCT FROM 'uid')) AS repeated_rows,
  (SELECT count(*) FROM county_deaths WHERE uid IS NULL) AS null_uid,
  (SELECT count(*) FROM county_deaths_a WHERE n_present = 0) AS no_count,
  (SELECT count(*) FROM county_deaths_a WHERE last_cell IS NULL AND n_present > 0) AS trailing_blank,
  (SELECT count(*) FROM county_deaths_a WHERE latest < max_present) AS falling
