-- One row per report serial number.
SELECT DISTINCT sno, observation_date, province_state, country_region, last_update, confirmed, deaths, recovered FROM daily_reports
