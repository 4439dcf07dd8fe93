-- Country counts per observed day, over every day on which they could be known, cut into runs of equal values.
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
), usable AS (
  SELECT lower(country) AS country_key, lower(province) AS province_key, obs_date, CAST(last_update AS DATE) AS day, last_update, sno, confirmed, deaths
  FROM checked WHERE valid AND last_update IS NOT NULL
), days AS (
  SELECT DISTINCT country_key, obs_date, day FROM usable
), ranked AS (
  SELECT k.country_key, k.obs_date, k.day, u.confirmed, u.deaths,
    row_number() OVER (PARTITION BY k.country_key, k.obs_date, k.day, u.province_key ORDER BY u.last_update DESC, u.sno DESC) AS rn
  FROM days k JOIN usable u ON u.country_key = k.country_key AND u.obs_date = k.obs_date AND u.day <= k.day
), known AS (
  SELECT country_key, obs_date, day, count(*) AS places, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM ranked WHERE rn = 1 GROUP BY 1, 2, 3
), changed AS (
  SELECT * FROM known
  QUALIFY (places, confirmed, deaths) IS DISTINCT FROM lag((places, confirmed, deaths)) OVER (PARTITION BY country_key, obs_date ORDER BY day)
)
SELECT country_key, obs_date, day AS known_from, lead(day) OVER (PARTITION BY country_key, obs_date ORDER BY day) - 1 AS known_until, places, confirmed, deaths
FROM changed
