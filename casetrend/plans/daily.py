"""Daily-report analyses: typing and validation, de-duplication, the
per-place-day upsert rule, the state timeline and report-quality views.

Daily reports are long: one row per place and day, counts as text, resent
copies repeated under the same serial number (``sno``), arriving out of date
order. This table is the one that grows with both places and days, so every
function here is a filter/projection or a keyed aggregation that Spark can
pre-aggregate on the map side before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.functions.text import (
    clean_name,
    fold_name,
    lenient_count,
    parse_mdy_date,
    parse_report_date,
    parse_update_time,
)

LATEST_COLUMNS = [
    "country", "province", "obs_date", "sno", "last_update", "confirmed", "deaths", "recovered"
]


def daily_reports_typed(reports: DataFrame) -> DataFrame:
    """Every report with typed day, stamp and counts, cleaned names and a validity flag."""
    typed = reports.select(
        F.col("sno").cast("bigint").alias("sno"),
        parse_report_date("observation_date").alias("obs_date"),
        clean_name("province_state").alias("province"),
        clean_name("country_region").alias("country"),
        parse_update_time("last_update").alias("last_update"),
        lenient_count("confirmed").alias("confirmed"),
        lenient_count("deaths").alias("deaths"),
        lenient_count("recovered").alias("recovered"),
    )
    valid = (
        F.col("obs_date").isNotNull()
        & F.col("country").isNotNull()
        & F.col("confirmed").isNotNull()
        & F.col("deaths").isNotNull()
    )
    return typed.withColumn("valid", valid)


def daily_reports_quarantine(reports: DataFrame) -> DataFrame:
    """Reports failing validation, verbatim, with the first failing check as reason."""
    obs = parse_report_date("observation_date")
    country = clean_name("country_region")
    confirmed = lenient_count("confirmed")
    deaths = lenient_count("deaths")
    reason = (
        F.when(obs.isNull(), F.lit("bad_date"))
        .when(country.isNull(), F.lit("no_country"))
        .when(confirmed.isNull(), F.lit("bad_confirmed"))
        .when(deaths.isNull(), F.lit("bad_deaths"))
    )
    return (
        reports.select(
            F.col("sno").cast("bigint").alias("sno"),
            "observation_date",
            "province_state",
            "country_region",
            "confirmed",
            "deaths",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def daily_reports_dedup(reports: DataFrame) -> DataFrame:
    """One row per serial number.

    Copies under one sno are equal in every column, so a plain ``distinct``
    is the de-duplication. Reports are dealt by sno first: each task then holds
    one small share of them, and not all those of the file that it reads.
    """
    return reports.select(
        F.col("sno").cast("bigint").alias("sno"),
        "observation_date",
        "province_state",
        "country_region",
        "last_update",
        "confirmed",
        "deaths",
        "recovered",
    ).repartition("sno").distinct()


def latest_per_place_day(typed: DataFrame) -> DataFrame:
    """The upsert rule on typed reports: per place key and day, the latest report.

    The place key is (country, province) after case folding, NULL province a
    value of its own. The latest report has the greatest last_update (NULL
    lowest), ties to the greatest sno; copies under one sno are equal, so
    the winner is unique. The rule is a first-row-per-group window; Spark
    plans it with a group limit on the map side, so each task ships at most
    one row per key into the shuffle. The outcome is independent of arrival
    order and unchanged by replaying reports.
    """
    # Valid reports come first, instead of a filter ahead of the window, which
    # would have to parse every report's text a second time.
    order = Window.partitionBy(F.lower("country"), F.lower("province"), "obs_date").orderBy(
        F.col("valid").desc(), F.col("last_update").desc_nulls_last(), F.col("sno").desc()
    )
    return (
        typed.withColumn("_rn", F.row_number().over(order))
        .filter((F.col("_rn") == 1) & F.col("valid"))
        .select(*LATEST_COLUMNS)
    )


def daily_latest_per_place_day(reports: DataFrame) -> DataFrame:
    return latest_per_place_day(daily_reports_typed(reports))


def place_name_variants(reports: DataFrame) -> DataFrame:
    """Spellings of one place that differ only by case or white space."""
    def key(c):
        return F.lower(F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", ""))

    names = reports.select(
        F.explode(
            F.array(
                F.struct(F.lit("province").alias("field"), F.col("province_state").alias("spelling")),
                F.struct(F.lit("country").alias("field"), F.col("country_region").alias("spelling")),
            )
        ).alias("n")
    ).select("n.field", "n.spelling").filter(F.col("spelling").isNotNull())
    counted = names.groupBy("field", key(F.col("spelling")).alias("match_key"), "spelling").agg(
        F.count(F.lit(1)).alias("reports")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("field", "match_key"))
    return (
        counted.withColumn("_spellings", spellings)
        .filter(F.col("_spellings") >= 2)
        .select("field", "match_key", "spelling", "reports")
    )


def late_reports(reports: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Reports last updated more than ``max_lag_days`` after the day they observe."""
    typed = daily_reports_typed(daily_reports_dedup(reports))
    lag = F.datediff(F.to_date("last_update"), F.col("obs_date"))
    return (
        typed.filter(F.col("obs_date").isNotNull() & F.col("last_update").isNotNull())
        .select("sno", "country", "province", "obs_date", "last_update", lag.alias("lag_days"))
        .filter(F.col("lag_days") > F.lit(max_lag_days))
    )


# ------------------------------------------------------------- state timeline


def state_reports(reports: DataFrame, state_list: DataFrame, country: str = "US") -> DataFrame:
    """The reports of recognised states of ``country``, as they came.

    The allow-list is applied as a left-semi join: a repeated allow-list name
    cannot repeat reports, and Spark broadcasts the list when its measured
    size is below the broadcast threshold (it does not grow with the data).
    """
    allowed = state_list.select(F.col("States").alias("province_state"))
    return reports.filter(F.col("country_region") == F.lit(country)).join(
        allowed, "province_state", "left_semi"
    )


def timeline_rows(reports: DataFrame, state_list: DataFrame, country: str = "US") -> DataFrame:
    """Typed observations of recognised states of ``country``, one row per kept report."""
    return state_reports(reports, state_list, country).select(
        F.col("province_state").alias("state"),
        parse_mdy_date("observation_date").alias("date"),
        lenient_count("confirmed").alias("confirmed"),
        lenient_count("deaths").alias("deaths"),
    )


def state_timeline(reports: DataFrame, state_list: DataFrame, country: str = "US") -> DataFrame:
    return timeline_rows(reports, state_list, country)


def allow_list_coverage(reports: DataFrame, state_list: DataFrame, country: str = "US") -> DataFrame:
    """Per allow-listed state: reports, distinct days, first and last day, days missing."""
    rows = timeline_rows(reports, state_list, country).filter(F.col("date").isNotNull())
    stats = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("date").alias("distinct_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    names = state_list.select(F.col("States").alias("state")).distinct()
    out = names.join(stats, "state", "left")
    span = F.datediff("last_date", "first_date") + 1
    return out.select(
        "state",
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce("distinct_days", F.lit(0)).cast("bigint").alias("distinct_days"),
        "first_date",
        "last_date",
        F.coalesce(span - F.col("distinct_days"), F.lit(0)).cast("bigint").alias("missing_days"),
    )


# ------------------------------------------------------------ country views


def country_key(c) -> F.Column:
    """Country match key: white space cleaned, lower-cased."""
    return fold_name(c)


def active_cases_by_country(reports: DataFrame) -> DataFrame:
    """Per country and day: places, confirmed, deaths, recovered and active cases."""
    latest = daily_latest_per_place_day(reports)
    out = latest.groupBy(country_key("country").alias("country_key"), F.col("obs_date").alias("date")).agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
    )
    return out.withColumn("active", F.col("confirmed") - F.col("deaths") - F.col("recovered"))


def place_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Runs of days with no valid report between a place's first and last report.

    After the per-place-day rule each place has at most one row per day, so
    the window partition of one place is bounded by the number of days.
    """
    latest = daily_latest_per_place_day(reports).select(
        F.lower("country").alias("country_key"), F.lower("province").alias("province_key"), "obs_date"
    )
    nxt = F.lead("obs_date").over(
        Window.partitionBy("country_key", "province_key").orderBy("obs_date")
    )
    return (
        latest.withColumn("_next", nxt)
        .filter(F.datediff("_next", "obs_date") > 1)
        .select(
            "country_key",
            "province_key",
            F.date_add("obs_date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "obs_date") - 1).alias("missing_days"),
        )
    )


def approx_distinct_places(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact valid-report count and a HyperLogLog++ estimate of places.

    The place is the case-folded province wrapped in a struct, so a NULL
    province counts as one place of its own.
    """
    typed = daily_reports_typed(reports).filter(F.col("valid"))
    return typed.groupBy(F.lower("country").alias("country_key")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct(F.struct(F.lower("province").alias("p")), rsd=rsd)
        .cast("double")
        .alias("places_estimate"),
    )


def approx_heavy_places(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Places holding at least ``min_share`` of all report rows.

    Counts are exact: map-side partial counts shrink the shuffle to one row
    per place and task, so exactness costs nothing extra here. The total is
    a one-row aggregate joined on a constant key; its size is fixed at one
    row, so broadcasting it is safe at any scale.
    """
    counts = reports.groupBy(
        F.col("country_region").alias("country"), F.col("province_state").alias("province")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = reports.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .filter(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select("country", "province", F.col("n").cast("double").alias("reports_estimate"))
    )
