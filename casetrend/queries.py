"""Ready-to-run jobs: each takes a session and the folder holding the source
tables (one Parquet dataset per table) and returns the result DataFrame.

These are thin bindings of the plan functions in ``casetrend.plans`` to the
stored tables; parameters keep their documented defaults. Jobs that write
use a folder under the session's checkpoint folder unless a target is given.
It belongs to the job and the present version of its tables, so a new
application goes on where a stopped one left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from casetrend.plans import country as country_plans
from casetrend.plans import county as county_plans
from casetrend.plans import curves as curve_plans
from casetrend.plans import daily as daily_plans
from casetrend.plans import history as history_plans
from casetrend.plans import incremental as step_plans
from casetrend.plans import reconcile as reconcile_plans
from casetrend.plans import state as state_plans
from casetrend.sources.storage import run_folder
from casetrend.sources.tables import SOURCE_TABLES, read_table


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


# ----------------------------------------------------------- county tables


def state_rates(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.state_rates(*_t(spark, base, "county_cases", "county_deaths"))


def state_rates_as_of(spark: SparkSession, base: str) -> DataFrame:
    """State rates as they stood on each of the six checkpoint days."""
    return county_plans.state_rates_as_of(*_t(spark, base, "county_cases", "county_deaths"))


def highest_case_rate(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.highest_case_rate(state_rates(spark, base))


def highest_death_rate(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.highest_death_rate(state_rates(spark, base))


def highest_fatality_rate(spark: SparkSession, base: str, floor: float = 5000) -> DataFrame:
    return county_plans.highest_fatality_rate(state_rates(spark, base), floor)


def lowest_case_rate(spark: SparkSession, base: str, floor: float = 5000) -> DataFrame:
    return county_plans.lowest_case_rate(state_rates(spark, base), floor)


def lowest_death_rate(spark: SparkSession, base: str, floor: float = 5000) -> DataFrame:
    return county_plans.lowest_death_rate(state_rates(spark, base), floor)


def lowest_fatality_rate(spark: SparkSession, base: str, floor: float = 5000) -> DataFrame:
    return county_plans.lowest_fatality_rate(state_rates(spark, base), floor)


def county_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_latest_snapshot(*_t(spark, base, "county_cases", "county_deaths"))


def county_series_long(spark: SparkSession, base: str, conflicts: str | None = None) -> DataFrame:
    """County counts by day. Differing rows of one uid are written to two tables under ``conflicts``."""
    conflicts = conflicts or run_folder(spark, "county_conflicts", base, "county_cases", "county_deaths")
    tables = dict(zip(("county_cases", "county_deaths"), _t(spark, base, "county_cases", "county_deaths")))
    for name, table in tables.items():
        step_plans.written_table(spark, county_plans.differing_rows(table), f"{conflicts}/{name}")
    return county_plans.county_series_long(*tables.values())


def county_daily_new(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_daily_new(*_t(spark, base, "county_cases", "county_deaths"))


def county_series_filled(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_series_filled(*_t(spark, base, "county_cases", "county_deaths"))


def county_rates(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_rates(*_t(spark, base, "county_cases", "county_deaths"))


def county_rank_within_state(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_rank_within_state(*_t(spark, base, "county_cases", "county_deaths"))


def county_population_by_state(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_population_by_state(*_t(spark, base, "county_deaths"))


def fips_normalized(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.fips_normalized(*_t(spark, base, "county_deaths"))


def county_file_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_file_mismatch(*_t(spark, base, "county_cases", "county_deaths"))


def county_load_audit(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.county_load_audit(*_t(spark, base, "county_cases", "county_deaths"))


def hotspot_counties(spark: SparkSession, base: str, as_of=None, threshold: float = 100.0) -> DataFrame:
    return county_plans.hotspot_counties(
        *_t(spark, base, "county_cases", "county_deaths"), as_of=as_of, threshold=threshold
    )


def state_corrections(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.state_corrections(*_t(spark, base, "county_cases", "county_deaths"))


def monthly_totals_by_level(spark: SparkSession, base: str) -> DataFrame:
    return county_plans.monthly_totals_by_level(*_t(spark, base, "county_cases", "county_deaths"))


# ------------------------------------------------------------ state series


def state_case_waves(spark: SparkSession, base: str, threshold: int = 200, quiet_days: int = 14) -> DataFrame:
    return curve_plans.state_case_waves(*_t(spark, base, "county_cases", "county_deaths"), threshold, quiet_days)


def state_growth_changes(spark: SparkSession, base: str, min_days: int = 14, penalty: float = 2.0) -> DataFrame:
    return curve_plans.state_growth_changes(*_t(spark, base, "county_cases", "county_deaths"), min_days, penalty)


def state_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_daily_totals(*_t(spark, base, "county_cases", "county_deaths"))


def state_daily_new(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_daily_new(*_t(spark, base, "county_cases", "county_deaths"))


def state_rolling_avg_7d(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_rolling_avg_7d(*_t(spark, base, "county_cases", "county_deaths"))


def state_peak_day(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_peak_day(*_t(spark, base, "county_cases", "county_deaths"))


def state_per_capita_timeline(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_per_capita_timeline(*_t(spark, base, "county_cases", "county_deaths"))


def state_fatality_timeline(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_fatality_timeline(*_t(spark, base, "county_cases", "county_deaths"))


def state_share_of_national(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_share_of_national(*_t(spark, base, "county_cases", "county_deaths"))


def state_weekly_new(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_weekly_new(*_t(spark, base, "county_cases", "county_deaths"))


def days_since_threshold(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    return state_plans.days_since_threshold(*_t(spark, base, "county_cases", "county_deaths"), threshold)


def state_doubling_time(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.state_doubling_time(*_t(spark, base, "county_cases", "county_deaths"))


def new_case_anomalies(spark: SparkSession, base: str, window: int = 28, z_min: float = 3.0) -> DataFrame:
    return state_plans.new_case_anomalies(*_t(spark, base, "county_cases", "county_deaths"), window, z_min)


def cases_to_deaths_lag(spark: SparkSession, base: str, max_lag: int = 28) -> DataFrame:
    return state_plans.cases_to_deaths_lag(*_t(spark, base, "county_cases", "county_deaths"), max_lag)


def us_reconciliation(spark: SparkSession, base: str, country: str = "US") -> DataFrame:
    return state_plans.us_reconciliation(
        *_t(spark, base, "county_cases", "county_deaths", "country_cases", "country_deaths"), country
    )


def first_case_dates(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.first_case_dates(
        *_t(spark, base, "county_cases", "county_deaths", "country_cases", "country_deaths")
    )


def missing_cells_report(spark: SparkSession, base: str) -> DataFrame:
    return state_plans.missing_cells_report(
        *_t(spark, base, "county_cases", "county_deaths", "country_cases", "country_deaths")
    )


# ---------------------------------------------------------- country tables


def country_deaths_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_deaths_checkpoints(*_t(spark, base, "country_deaths"))


def country_cases_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_cases_checkpoints(*_t(spark, base, "country_cases"))


def fatality_ranking(spark: SparkSession, base: str, as_of="5/2/21", precise_total: bool = False) -> DataFrame:
    return country_plans.fatality_ranking(
        *_t(spark, base, "country_cases", "country_deaths"), as_of=as_of, precise_total=precise_total
    )


def country_vs_global(spark: SparkSession, base: str, country: str = "US") -> DataFrame:
    return country_plans.country_vs_global(*_t(spark, base, "country_cases", "country_deaths"), country)


def country_report(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_report(*_t(spark, base, "country_cases", "country_deaths"))


def country_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_daily_totals(*_t(spark, base, "country_cases", "country_deaths"))


def global_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.global_daily_totals(*_t(spark, base, "country_cases", "country_deaths"))


def country_daily_new(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_daily_new(*_t(spark, base, "country_cases", "country_deaths"))


def country_rolling_avg_7d(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_rolling_avg_7d(*_t(spark, base, "country_cases", "country_deaths"))


def country_monthly_new(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_monthly_new(*_t(spark, base, "country_cases", "country_deaths"))


def country_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_latest_snapshot(*_t(spark, base, "country_cases", "country_deaths"))


def top_countries_recent(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return country_plans.top_countries_recent(*_t(spark, base, "country_cases", "country_deaths"), k)


def checkpoint_growth(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.checkpoint_growth(*_t(spark, base, "country_cases", "country_deaths"))


def country_share_of_global(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_share_of_global(*_t(spark, base, "country_cases", "country_deaths"))


def country_rank_by_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_rank_by_checkpoint(*_t(spark, base, "country_cases"))


def country_file_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return country_plans.country_file_mismatch(*_t(spark, base, "country_cases", "country_deaths"))


# ------------------------------------------------------------ daily reports


def daily_reports_typed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every report typed, as the table written under ``target``."""
    target = target or run_folder(spark, "daily_reports_typed", base, "daily_reports")
    return step_plans.written_table(spark, daily_plans.daily_reports_typed(*_t(spark, base, "daily_reports")), target)


def daily_reports_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Invalid reports, as the table written under ``target``; the valid ones go to a table beside it."""
    target = target or run_folder(spark, "daily_reports_quarantine", base, "daily_reports")
    return step_plans.split_reports(spark, *_t(spark, base, "daily_reports"), target)[1]


def daily_reports_dedup(spark: SparkSession, base: str) -> DataFrame:
    return daily_plans.daily_reports_dedup(*_t(spark, base, "daily_reports"))


def daily_latest_per_place_day(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The latest report per place and day, merged into the table under ``target``."""
    target = target or run_folder(spark, "daily_latest_per_place_day", base, "daily_reports")
    return step_plans.daily_latest_merge(spark, {"all reports": read_table(spark, base, "daily_reports")}, target)


def place_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return daily_plans.place_name_variants(*_t(spark, base, "daily_reports"))


def late_reports(spark: SparkSession, base: str, max_lag_days: int = 1) -> DataFrame:
    return daily_plans.late_reports(*_t(spark, base, "daily_reports"), max_lag_days)


def state_timeline(spark: SparkSession, base: str, country: str = "US") -> DataFrame:
    return daily_plans.state_timeline(*_t(spark, base, "daily_reports", "state_list"), country)


def allow_list_coverage(spark: SparkSession, base: str, country: str = "US") -> DataFrame:
    return daily_plans.allow_list_coverage(*_t(spark, base, "daily_reports", "state_list"), country)


def active_cases_by_country(spark: SparkSession, base: str) -> DataFrame:
    return daily_plans.active_cases_by_country(*_t(spark, base, "daily_reports"))


def place_reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return daily_plans.place_reporting_gaps(*_t(spark, base, "daily_reports"))


def approx_distinct_places(spark: SparkSession, base: str) -> DataFrame:
    return daily_plans.approx_distinct_places(*_t(spark, base, "daily_reports"))


def approx_heavy_places(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    return daily_plans.approx_heavy_places(*_t(spark, base, "daily_reports"), min_share)


def country_totals_as_known(spark: SparkSession, base: str) -> DataFrame:
    return history_plans.country_totals_as_known(*_t(spark, base, "daily_reports"))


def state_source_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_plans.state_source_reconciliation(*_t(spark, base, "daily_reports", "state_list", "county_cases", "county_deaths"))


def daily_vs_wide_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_plans.daily_vs_wide_reconciliation(
        *_t(spark, base, "daily_reports", "country_cases", "country_deaths")
    )


# ------------------------------------------------------------------ models


# ----------------------------------------------------------------- exports
