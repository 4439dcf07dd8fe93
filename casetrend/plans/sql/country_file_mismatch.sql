-- Places found in only one of the two country tables.
SELECT DISTINCT province_state AS province, country_region AS country, 'country_cases' AS present_in FROM country_cases a
WHERE NOT EXISTS (SELECT 1 FROM country_deaths b WHERE a.province_state IS NOT DISTINCT FROM b.province_state AND a.country_region IS NOT DISTINCT FROM b.country_region)
UNION ALL
SELECT DISTINCT province_state, country_region, 'country_deaths' FROM country_deaths a
WHERE NOT EXISTS (SELECT 1 FROM country_cases b WHERE a.province_state IS NOT DISTINCT FROM b.province_state AND a.country_region IS NOT DISTINCT FROM b.country_region)
