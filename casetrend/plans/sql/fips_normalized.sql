-- County codes in one five-digit form.
WITH d AS (SELECT DISTINCT * FROM county_deaths WHERE uid IS NOT NULL AND uid <> 'uid')
SELECT uid, fips AS fips_raw,
  CASE WHEN regexp_full_match(fips, '[0-9]+(\.0)?') AND length(regexp_extract(fips, '^([0-9]+)', 1)) <= 5
       THEN lpad(regexp_extract(fips, '^([0-9]+)', 1), 5, '0') END AS fips5
FROM d
