-- Recognised states' daily reports beside the county tables.
WITH typed AS (
  SELECT sno, CAST(CASE
    WHEN regexp_full_match(observation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(observation_date, '%m/%d/%Y')
    WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(observation_date, '%Y-%m-%d')
    WHEN regexp_full_match(observation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
      THEN try_strptime(regexp_replace(observation_date, '/([0-9]{2})$', '/20\1'), '%m/%d/%Y')
  END AS DATE) AS obs_date,
    NULLIF(regexp_replace(regexp_replace(province_state, '\s+', ' ', 'g'), '^ | $', '', 'g'), '') AS province,
    NULLIF(regexp_replace(regexp_replace(country_region, '\s+', ' ', 'g'), '^ | $', '', 'g'), '') AS country,
    CASE
    WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
      THEN try_strptime(regexp_replace(last_update, '^([0-9]{1,2}/[0-9]{1,2}/)([0-9]{2}) ', '\120\2 '), '%m/%d/%Y %H:%M')
  END AS last_update,
    CASE WHEN regexp_full_match(confirmed, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(confirmed, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS confirmed, CASE WHEN regexp_full_match(deaths, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(deaths, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS deaths, CASE WHEN regexp_full_match(recovered, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(recovered, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS recovered
  FROM daily_reports
), checked AS (
  SELECT *, (obs_date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL AND deaths IS NOT NULL) AS valid FROM typed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(country), lower(province), obs_date
                               ORDER BY last_update DESC NULLS LAST, sno DESC) AS rn
  FROM checked WHERE valid
), latest AS (
  SELECT country, province, obs_date, sno, last_update, confirmed, deaths, recovered FROM ranked WHERE rn = 1
), c AS (
  SELECT DISTINCT * FROM county_cases WHERE uid IS NOT NULL AND uid <> 'uid'
), d AS (
  SELECT DISTINCT * FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid'
), cl AS (
  SELECT uid, province_state AS state, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(v AS BIGINT) AS cases
  FROM c UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), dl AS (
  SELECT uid, province_state AS state, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date, CAST(v AS BIGINT) AS deaths
  FROM d UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), long AS (
  SELECT coalesce(cl.uid, dl.uid) AS uid, coalesce(cl.state, dl.state) AS state,
         coalesce(cl.date, dl.date) AS date, cl.cases, dl.deaths
  FROM cl FULL JOIN dl ON cl.uid = dl.uid AND cl.date = dl.date
), totals AS (
  SELECT state, date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM long GROUP BY state, date
), daily AS (
  SELECT lower(province) AS key, obs_date AS date, CAST(sum(confirmed) AS BIGINT) AS daily_confirmed, CAST(sum(deaths) AS BIGINT) AS daily_deaths
  FROM latest WHERE lower(country) = 'us' GROUP BY 1, 2
), counties AS (
  SELECT lower(regexp_replace(regexp_replace(state, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS key, date,
         CAST(sum(cases) AS BIGINT) AS county_cases, CAST(sum(deaths) AS BIGINT) AS county_deaths
  FROM totals GROUP BY 1, 2
), names AS (
  SELECT DISTINCT States AS state, lower(regexp_replace(regexp_replace(States, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS key FROM state_list
)
SELECT state, date, daily_confirmed, county_cases, daily_confirmed - county_cases AS case_gap,
  daily_deaths, county_deaths, daily_deaths - county_deaths AS death_gap
FROM (SELECT * FROM daily FULL JOIN counties USING (key, date)) JOIN names USING (key)
