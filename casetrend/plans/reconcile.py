"""Cross-source reconciliation: the long daily reports against the wide
country and county tables, per folded place name and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.functions.text import fold_name
from casetrend.plans.country import country_key_totals
from casetrend.plans.daily import daily_latest_per_place_day
from casetrend.plans.state import state_daily_totals


def daily_vs_wide_reconciliation(
    reports: DataFrame, country_cases: DataFrame, country_deaths: DataFrame
) -> DataFrame:
    """Per country key and day: daily-report sums beside wide-table sums, with gaps.

    Both sides are aggregated to one row per key and day before the full
    outer join, so the join meets at most one row per side.
    """
    daily = daily_latest_per_place_day(reports).groupBy(
        fold_name("country").alias("country_key"), F.col("obs_date").alias("date")
    ).agg(F.sum("confirmed").alias("daily_confirmed"), F.sum("deaths").alias("daily_deaths"))
    wide = country_key_totals(country_cases, country_deaths)
    out = daily.join(wide, ["country_key", "date"], "full")
    return out.select(
        "country_key",
        "date",
        "daily_confirmed",
        "wide_cases",
        (F.col("daily_confirmed") - F.col("wide_cases")).alias("case_gap"),
        "daily_deaths",
        "wide_deaths",
        (F.col("daily_deaths") - F.col("wide_deaths")).alias("death_gap"),
    )


def state_source_reconciliation(
    reports: DataFrame, state_list: DataFrame, county_cases: DataFrame, county_deaths: DataFrame, country: str = "US"
) -> DataFrame:
    """Per recognised state and day: the daily reports' counts beside those of the county tables, with gaps.

    Names match whatever their case and white space. Both sides are summed up per
    name and day before they meet.
    """
    latest = daily_latest_per_place_day(reports).where(fold_name("country") == fold_name(F.lit(country)))
    daily = latest.groupBy(fold_name("province").alias("key"), F.col("obs_date").alias("date")).agg(
        F.sum("confirmed").alias("daily_confirmed"), F.sum("deaths").alias("daily_deaths")
    )
    counties = state_daily_totals(county_cases, county_deaths).groupBy(fold_name("state").alias("key"), "date").agg(
        F.sum("cases").alias("county_cases"), F.sum("deaths").alias("county_deaths")
    )
    names = state_list.select(F.col("States").alias("state"), fold_name("States").alias("key")).distinct()
    return daily.join(counties, ["key", "date"], "full").join(names, "key").select(
        "state",
        "date",
        "daily_confirmed",
        "county_cases",
        (F.col("daily_confirmed") - F.col("county_cases")).alias("case_gap"),
        "daily_deaths",
        "county_deaths",
        (F.col("daily_deaths") - F.col("county_deaths")).alias("death_gap"),
    )
