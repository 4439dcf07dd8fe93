-- Per allow-listed state: reports, distinct days, first and last day and missing days.
WITH t AS (
  SELECT province_state AS state,
    CAST(CASE WHEN regexp_full_match(observation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(observation_date, '%m/%d/%Y') END AS DATE) AS date
  FROM daily_reports WHERE country_region = 'US' AND province_state IN (SELECT States FROM state_list)
), s AS (
  SELECT state, count(*) AS reports, count(DISTINCT date) AS distinct_days, min(date) AS first_date, max(date) AS last_date
  FROM t WHERE date IS NOT NULL GROUP BY state
)
SELECT l.States AS state, coalesce(reports, 0) AS reports, coalesce(distinct_days, 0) AS distinct_days, first_date, last_date,
       CAST(coalesce(last_date - first_date + 1 - distinct_days, 0) AS BIGINT) AS missing_days
FROM (SELECT DISTINCT States FROM state_list) l LEFT JOIN s ON l.States = s.state
