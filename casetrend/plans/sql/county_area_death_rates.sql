-- Death rates over all counties within 100 km of each other, every pair compared.
WITH rows AS (
  SELECT DISTINCT * FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid'
), latest AS (
  SELECT row_number() OVER () AS n, * FROM rows
), cells AS (
  SELECT n, last(v ORDER BY k) AS deaths
  FROM latest UNPIVOT (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'))) GROUP BY n
), placed AS (
  SELECT n, uid, province_state AS state, admin2 AS county, population, deaths,
         radians(TRY_CAST(lat AS DOUBLE)) AS lat, radians(TRY_CAST(lon AS DOUBLE)) AS lon
  FROM latest JOIN cells USING (n)
  WHERE population > 0 AND regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')
    AND abs(TRY_CAST(lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(lon AS DOUBLE)) <= 180
    AND NOT (TRY_CAST(lat AS DOUBLE) = 0 AND TRY_CAST(lon AS DOUBLE) = 0)
)
SELECT a.uid, a.state, a.county, count(*) AS counties, CAST(sum(b.population) AS BIGINT) AS area_population, CAST(sum(b.deaths) AS BIGINT) AS area_deaths,
  CAST(sum(b.deaths) AS DOUBLE) / sum(b.population) * 100000 AS deaths_per_100k
FROM placed a JOIN placed b
  ON 2 * 6371 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 100
GROUP BY a.n, a.uid, a.state, a.county
