"""What the daily reports showed at the time: counts as known on any later day,
and places that fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.plans.daily import daily_reports_typed

# ------------------------------------------------------ counts as known then


def country_totals_as_known(reports: DataFrame) -> DataFrame:
    """Per country and day observed: its counts, with the days from and until which they were the known ones.

    A report is known from the day of its last update. Each place's newest
    report per update day replaces the one known before, so the country's counts
    change by the difference. The differences of all places add up per update
    day, and running sums over these days give what was known. The last period
    of a day has no end. No group holds more rows than there are update days.
    """
    known = daily_reports_typed(reports).where("valid AND last_update IS NOT NULL")
    place = ["country_key", "province_key", "obs_date"]
    newest = known.groupBy(
        F.lower("country").alias("country_key"), F.lower("province").alias("province_key"), "obs_date", F.to_date("last_update").alias("day")
    ).agg(F.max(F.struct("last_update", "sno", "confirmed", "deaths")).alias("r"))
    before = Window.partitionBy(*place).orderBy("day")

    def change(value: F.Column) -> F.Column:
        return value - F.lag(value, 1).over(before)

    confirmed, deaths = F.col("r.confirmed"), F.col("r.deaths")
    changes = newest.select(
        *place,
        "day",
        F.when(F.lag("day").over(before).isNull(), 1).otherwise(0).alias("places"),
        F.coalesce(change(confirmed), confirmed).alias("confirmed"),
        F.coalesce(change(deaths), deaths).alias("deaths"),
    )
    per_day = changes.groupBy("country_key", "obs_date", "day").agg(*[F.sum(c).alias(c) for c in ("places", "confirmed", "deaths")])
    by_day = Window.partitionBy("country_key", "obs_date").orderBy("day")
    moved = per_day.where("places != 0 OR confirmed != 0 OR deaths != 0")
    return moved.select(
        "country_key",
        "obs_date",
        F.col("day").alias("known_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("known_until"),
        *[F.sum(c).over(by_day).alias(c) for c in ("places", "confirmed", "deaths")],
    )


def known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The rows of ``history`` that held on ``day``: one per country and day observed, for those reported by then."""
    holds = (F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") >= F.lit(day)))
    return history.where(holds).drop("known_from", "known_until")


# ------------------------------------------------------------- silent places


def report_days(reports: DataFrame) -> DataFrame:
    """Per place: the days for which it sent a valid report, as a sorted array (``days``).

    The reports are dealt to all tasks before their text is parsed, as they may
    lie in a single file.
    """
    typed = daily_reports_typed(reports.repartition("sno"))
    places = typed.groupBy(F.lower("country").alias("country_key"), F.lower("province").alias("province_key"))
    return places.agg(F.array_sort(F.collect_set(F.when(F.col("valid"), F.col("obs_date")))).alias("days")).where(F.size("days") > 0)


def silences(places: DataFrame, silent_days: int = 14) -> DataFrame:
    """Per place and silence: the report before it, the one that ended it if any, and the days without a report.

    ``places`` is what ``report_days`` returns. A silence that nothing has ended
    yet lasts through the last day for which any place has reported.
    """
    today = places.agg(F.max(F.array_max("days")).alias("_today"))
    pairs = F.arrays_zip("days", F.slice("days", 2, F.size("days")).alias("next"))
    spans = places.crossJoin(F.broadcast(today)).select("country_key", "province_key", "_today", F.inline(pairs))
    missing = F.when(F.col("next").isNull(), F.datediff("_today", "days")).otherwise(F.datediff("next", "days") - 1)
    return spans.select("country_key", "province_key", F.col("days").alias("last_report"), F.col("next").alias("resumed"), missing.alias("missing_days")).where(
        F.col("missing_days") >= silent_days
    )


def silent_places(reports: DataFrame, silent_days: int = 14) -> DataFrame:
    """The silences shown by a complete table of reports."""
    return silences(report_days(reports), silent_days)
