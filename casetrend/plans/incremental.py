"""Restartable incremental jobs: batches of reports merged into the
per-place-day table, report arrivals appended to the state timeline, and
newly published blocks of day columns merged into the long county series.

Each job takes the arriving pieces by name, in order, and on restart skips those
that its table already holds. Upserted tables are partitioned by month, so one
step rewrites only the months that it touches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrend.functions.dates import date_columns
from casetrend.operators.merge import StepTable, computed_once
from casetrend.plans.county import county_series_long
from casetrend.plans.daily import LATEST_COLUMNS, daily_reports_quarantine, daily_reports_typed, latest_per_place_day, timeline_rows

MONTH = "_month"


def _month_of(col: str) -> F.Column:
    return (F.year(col) * 100 + F.month(col)).cast("int")


def _place_day() -> list[F.Column]:
    """What tells apart the rows of one month: place key and day."""
    return [F.lower("country"), F.lower("province"), F.col("obs_date")]


def _latest_rule(rows: DataFrame, keys: list) -> DataFrame:
    """The per-place-day rule over already-typed latest rows (idempotent). Rows are sorted by ``keys`` in their order."""
    best = F.max(
        F.struct("last_update", "sno", "country", "province", "confirmed", "deaths", "recovered")
    ).alias("r")
    out = rows.groupBy(*keys).agg(best)
    return out.select(
        F.col("r.country").alias("country"),
        F.col("r.province").alias("province"),
        "obs_date",
        F.col("r.sno").alias("sno"),
        F.col("r.last_update").alias("last_update"),
        F.col("r.confirmed").alias("confirmed"),
        F.col("r.deaths").alias("deaths"),
        F.col("r.recovered").alias("recovered"),
        MONTH,
    )


PLACE_DAYS = f"country string, province string, obs_date date, sno bigint, last_update timestamp, confirmed bigint, deaths bigint, recovered bigint, {MONTH} int"


def place_day_table(spark: SparkSession, root: str) -> StepTable:
    """The table of each place's latest report per day."""
    return StepTable(spark, root, PLACE_DAYS, MONTH)


def place_day_versions(spark: SparkSession, root: str) -> StepTable:
    """The latest reports per place and day of each batch by itself; ``latest_of_versions`` settles them."""
    return StepTable(spark, root, PLACE_DAYS)


def latest_of_versions(rows: DataFrame) -> DataFrame:
    """Each place's latest report per day out of those that several batches brought.

    Within one batch no place has two reports of a day. So rows are dealt as they
    are, instead of sorted and grouped before the shuffle as well.
    """
    return _latest_rule(rows.repartition(*_place_day()), [*_place_day(), MONTH]).select(*LATEST_COLUMNS)


def latest_of_batch(batch: DataFrame) -> DataFrame:
    """The latest valid report per place and day within one batch of raw reports.

    A batch may lie in a single file. It is dealt to all tasks first, since
    parsing its text takes far longer than moving it.
    """
    return latest_per_place_day(daily_reports_typed(batch.repartition("sno"))).withColumn(MONTH, _month_of("obs_date"))


def merge_latest(table: StepTable, piece: str, latest: DataFrame) -> list:
    """Upsert a batch's latest reports; returns the months (``yyyymm``) that they touch."""
    return table.merge(piece, latest, lambda rows: _latest_rule(rows, [MONTH, *_place_day()]), _place_day())


def daily_latest_merge(spark: SparkSession, batches: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Apply named report batches in order to the per-place-day table under ``root``.

    A rerun after a stop resumes at the first batch that the table lacks; a
    batch applied twice changes nothing.
    """
    table = place_day_table(spark, root)
    done = table.done()
    for piece, batch in batches.items():
        if piece not in done:
            with computed_once(latest_of_batch(batch)) as latest:
                merge_latest(table, piece, latest)
    return table.read().select(*LATEST_COLUMNS)


def written_table(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """``rows`` as written under ``root``; a finished earlier run is read and not repeated."""
    table = StepTable(spark, root, rows.schema)
    if not table.done():
        table.add("all", rows)
    return table.read()


def split_reports(spark: SparkSession, reports: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid reports, typed, and all others, as they came, to two tables; returns (valid, quarantined)."""
    valid = daily_reports_typed(reports).where("valid").drop("valid")
    return written_table(spark, valid, f"{root}/valid"), written_table(spark, daily_reports_quarantine(reports), f"{root}/quarantine")


def state_timeline_incremental(
    spark: SparkSession,
    arrivals: Mapping[str, DataFrame],
    state_list: DataFrame,
    root: str,
    country: str = "US",
) -> DataFrame:
    """Append each named arrival's kept, typed reports to the timeline under ``root``; none is kept twice or skipped."""
    table = StepTable(spark, root, "state string, date date, confirmed bigint, deaths bigint")
    done = table.done()
    for piece, rows in arrivals.items():
        if piece not in done:
            table.add(piece, timeline_rows(rows, state_list, country))
    return table.read()


def _series_rule(rows: DataFrame) -> DataFrame:
    """Latest arrival wins per (uid, date)."""
    best = F.max(F.struct("_arrival", "state", "cases", "deaths")).alias("r")
    return rows.groupBy("uid", "date", MONTH).agg(best).select(
        "uid",
        "date",
        F.col("r.state").alias("state"),
        F.col("r.cases").alias("cases"),
        F.col("r.deaths").alias("deaths"),
        F.col("r._arrival").alias("_arrival"),
        MONTH,
    )


def county_series_merge(
    spark: SparkSession, blocks: Mapping[str, tuple[DataFrame, DataFrame]], root: str
) -> DataFrame:
    """Merge named blocks of day columns (cases block, deaths block) into the long series.

    Each block holds every county row with its identifying columns and some
    day columns; it is cleaned and matched on uid exactly like the full
    tables, reshaped to one row per county and day, and upserted by
    (uid, date), a value arriving again replacing the earlier one.
    """
    schema = f"uid string, state string, date date, cases bigint, deaths bigint, _arrival int, {MONTH} int"
    table = StepTable(spark, root, schema, MONTH)
    done = table.done()
    for step, (piece, (cases, deaths)) in enumerate(blocks.items(), start=1):
        if piece not in done:
            days = [day for _, day in [*date_columns(cases), *date_columns(deaths)]]
            months = sorted({f"{day:%Y%m}" for day in days})
            long = county_series_long(cases, deaths).withColumns({"_arrival": F.lit(step), MONTH: _month_of("date")})
            stored, arriving = table.read(months), F.col("date").between(min(days), max(days))
            # A block holds each county and day once. Only days that came before have to be matched with it.
            if not stored.where(arriving).isEmpty():
                long = _series_rule(long.unionByName(stored.where(arriving)))
            table.add(piece, long.unionByName(stored.where(~arriving)), months)
    return table.read().select("uid", "state", "date", "cases", "deaths")
