-- Per checkpoint day and state: summed county counts as they stood on that day
-- (each row's last non-NULL cell on or before it), with unrounded percentages.
WITH days(as_of, upto) AS (
  VALUES (DATE '2020-02-02', 'd2020_02_02'), (DATE '2020-05-02', 'd2020_05_02'),
         (DATE '2020-08-02', 'd2020_08_02'), (DATE '2020-11-02', 'd2020_11_02'),
         (DATE '2021-02-20', 'd2021_02_20'), (DATE '2021-05-02', 'd2021_05_02')
), c AS (
  SELECT row_number() OVER () AS rid, * FROM county_cases WHERE uid IS DISTINCT FROM 'uid'
), cl AS (
  SELECT rid, as_of, arg_max(v, k) AS latest
  FROM (FROM c UNPIVOT (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))) u
  JOIN days ON u.k <= days.upto
  GROUP BY rid, as_of
), d AS (
  SELECT row_number() OVER () AS rid, * FROM county_deaths WHERE uid IS DISTINCT FROM 'uid'
), dl AS (
  SELECT rid, as_of, arg_max(v, k) AS latest
  FROM (FROM d UNPIVOT (v FOR k IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))) u
  JOIN days ON u.k <= days.upto
  GROUP BY rid, as_of
), cs AS (
  SELECT days.as_of, c.province_state AS state, CAST(sum(cl.latest) AS BIGINT) AS total_confirmed
  FROM c CROSS JOIN days LEFT JOIN cl ON cl.rid = c.rid AND cl.as_of = days.as_of
  GROUP BY 1, 2
), ds AS (
  SELECT days.as_of, d.province_state AS state, CAST(sum(dl.latest) AS BIGINT) AS total_deaths,
         CAST(sum(d.population) AS BIGINT) AS total_pop
  FROM d CROSS JOIN days LEFT JOIN dl ON dl.rid = d.rid AND dl.as_of = days.as_of
  GROUP BY 1, 2
)
SELECT cs.as_of, cs.state, total_confirmed, total_deaths, total_pop,
       total_confirmed::DOUBLE / NULLIF(total_pop, 0)::DOUBLE * 100 AS confirmed_over_pop,
       total_deaths::DOUBLE / NULLIF(total_pop, 0)::DOUBLE * 100 AS deaths_over_pop,
       total_deaths::DOUBLE / NULLIF(total_confirmed, 0)::DOUBLE * 100 AS deaths_over_confirmed
FROM cs JOIN ds ON cs.state = ds.state AND cs.as_of = ds.as_of
