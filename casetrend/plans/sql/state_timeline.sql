-- Typed reports of the focus country's allow-listed states, one row per kept report.
SELECT province_state AS state,
  CAST(CASE WHEN regexp_full_match(observation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(observation_date, '%m/%d/%Y') END AS DATE) AS date,
  CASE WHEN regexp_full_match(confirmed, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(confirmed, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS confirmed, CASE WHEN regexp_full_match(deaths, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(deaths, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS deaths
FROM daily_reports
WHERE country_region = 'US' AND province_state IN (SELECT States FROM state_list)
