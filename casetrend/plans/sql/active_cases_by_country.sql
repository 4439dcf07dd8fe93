-- Per folded country and day: places, counts and active cases from the latest reports.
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
)
SELECT lower(NULLIF(regexp_replace(regexp_replace(country, '\s+', ' ', 'g'), '^ | $', '', 'g'), '')) AS country_key, obs_date AS date, count(*) AS places,
  CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
  CAST(sum(confirmed) - sum(deaths) - sum(recovered) AS BIGINT) AS active
FROM latest GROUP BY 1, 2
