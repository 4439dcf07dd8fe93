-- County cells reshaped to one row per uid and day, matched on uid. Where rows of
-- one uid differ, a cell is kept if they agree on it.
WITH c AS (
  SELECT DISTINCT * FROM county_cases WHERE uid IS NOT NULL AND uid <> 'uid'
), d AS (
  SELECT DISTINCT * FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid'
), cl AS (
  SELECT uid, min(province_state) AS state, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date,
         CASE WHEN min(v) = max(v) AND count(v) = count(*) THEN CAST(min(v) AS BIGINT) END AS cases
  FROM c UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  GROUP BY uid, k
), dl AS (
  SELECT uid, min(province_state) AS state, CAST(strptime(k, 'd%Y_%m_%d') AS DATE) AS date,
         CASE WHEN min(v) = max(v) AND count(v) = count(*) THEN CAST(min(v) AS BIGINT) END AS deaths
  FROM d UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
  GROUP BY uid, k
), long AS (
  SELECT coalesce(cl.uid, dl.uid) AS uid, coalesce(cl.state, dl.state) AS state,
         coalesce(cl.date, dl.date) AS date, cl.cases, dl.deaths
  FROM cl FULL JOIN dl ON cl.uid = dl.uid AND cl.date = dl.date
)
SELECT uid, state, date, cases, deaths FROM long
