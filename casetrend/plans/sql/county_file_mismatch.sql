-- uids present in only one county table.
WITH c AS (SELECT uid, min(province_state) AS state FROM county_cases WHERE uid IS NOT NULL AND uid <> 'uid' GROUP BY uid),
d AS (SELECT uid, min(province_state) AS state FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid' GROUP BY uid)
SELECT uid, state, 'county_cases' AS only_in FROM c WHERE uid NOT IN (SELECT uid FROM d)
UNION ALL
SELECT uid, state, 'county_deaths' FROM d WHERE uid NOT IN (SELECT uid FROM c)
