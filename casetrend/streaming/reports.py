"""Structured Streaming over daily reports.

Reports arrive as an unbounded stream of files. Each micro-batch is typed and
reduced with the per-place-day rule, and what is left is added to a table
through ``foreachBatch``. The same rule, applied on reading, settles places and
days that several micro-batches reported. So nothing that was written is
written again, however many days a delivery concerns. The stream's checkpoint
records which input was consumed, and a micro-batch that Spark replays after a
failure replaces itself: a restart neither loses nor double counts reports. No
watermark drops late data, and no per-key state grows in the state store: the
table is the state.

Derived views are computed from the maintained tables on demand. For the daily
country totals, each micro-batch adds by how much it changed every (country,
day), so that they are plain sums. Threshold alerts are delivered once per place.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrend.operators.merge import StepTable, computed_once
from casetrend.plans.incremental import latest_of_batch, latest_of_versions, place_day_versions

RAW_SCHEMA = (
    "sno bigint, observation_date string, province_state string, country_region string, "
    "last_update string, confirmed string, deaths string, recovered string"
)


def report_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Daily reports as an unbounded stream of Parquet files under ``source``.

    A micro-batch takes all files that have arrived, or ``files_per_trigger`` at
    most. Each looks up what is stored of its places, so a limit makes a delivery
    of many files cost as many lookups.
    """
    stream = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(source)


def _place_days(spark: SparkSession, root: str) -> StepTable:
    return place_day_versions(spark, posixpath.join(root, "place_day"))


def _changes(spark: SparkSession, root: str) -> StepTable:
    schema = "country_key string, date date, places bigint, confirmed bigint, deaths bigint"
    return StepTable(spark, posixpath.join(root, "country_day_changes"), schema)


def _alerts(spark: SparkSession, root: str) -> StepTable:
    schema = "country string, province string, alert_date date, confirmed bigint, _batch bigint"
    return StepTable(spark, posixpath.join(root, "alerts"), schema)


def country_latest(place_day: DataFrame) -> DataFrame:
    """Per country key: the sum over places of each place's latest-day report."""
    per_place = place_day.groupBy(F.lower("country").alias("country_key"), F.lower("province").alias("_pk")).agg(
        F.max(F.struct("obs_date", "confirmed", "deaths")).alias("p")
    )
    return per_place.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("p.confirmed").alias("confirmed"),
        F.sum("p.deaths").alias("deaths"),
        F.max("p.obs_date").alias("as_of"),
    )


def country_day_totals(place_day: DataFrame) -> DataFrame:
    """Per country key and day: places reporting and summed counts."""
    return place_day.groupBy(F.lower("country").alias("country_key"), F.col("obs_date").alias("date")).agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
    )


def threshold_alerts(place_day: DataFrame, threshold: int = 1000) -> DataFrame:
    """Per place key: the first day whose latest report reached ``threshold``."""
    hits = place_day.filter(F.col("confirmed") >= F.lit(threshold))
    first = hits.groupBy(F.lower("country").alias("_ck"), F.lower("province").alias("_pk")).agg(
        F.min(F.struct("obs_date", "country", "province", "confirmed")).alias("f")
    )
    return first.select(
        F.col("f.country").alias("country"),
        F.col("f.province").alias("province"),
        F.col("f.obs_date").alias("alert_date"),
        F.col("f.confirmed").alias("confirmed"),
    )


def of_reported_months(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose place and month ``arrived`` has reports of."""
    place_month = F.xxhash64(F.lower("country"), F.lower("province"), F.trunc("obs_date", "month"))
    # One number per place and month; a chance match only lets some more rows through.
    reported = F.broadcast(arrived.select(place_month.alias("_reported")).distinct())
    return stored.withColumn("_reported", place_month).join(reported, "_reported", "left_semi").drop("_reported")


def settled(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Per place and day in ``arrived``: its latest report now, and the counts of the one before (NULL if there was none)."""
    # A delivery mostly concerns a short time, and files that hold none of its days are not read.
    first, last = arrived.agg(F.min("obs_date"), F.max("obs_date")).first()
    known = of_reported_months(stored.where(F.col("obs_date").between(first, last)), arrived)
    report = F.struct("last_update", "sno", "country", "province", "confirmed", "deaths")
    both = arrived.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
    found = both.groupBy(F.lower("country").alias("country_key"), F.lower("province").alias("_pk"), "obs_date").agg(
        F.max(report).alias("now"), F.max(F.when(~F.col("_new"), report)).alias("before"), F.bool_or("_new").alias("_new")
    )
    return found.where("_new").select(
        "country_key", "obs_date", "now.country", "now.province", "now.confirmed", "now.deaths",
        F.col("before.confirmed").alias("old_confirmed"), F.col("before.deaths").alias("old_deaths"),
    )


def run_report_stream(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    threshold: int = 1000,
    available_now: bool = True,
):
    """Maintain the place-day table, the changes of country totals and the alerts under ``root``.

    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running and the caller owns the query handle.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        session, piece, number = batch.sparkSession, f"batch {batch_id}", F.lit(batch_id).cast("bigint").alias("_batch")
        table, changes, alerts = (make(session, root) for make in (_place_days, _changes, _alerts))
        if piece in alerts.done():
            return  # finished before a stop
        if piece not in table.done():
            table.add(piece, latest_of_batch(batch))
        with computed_once(settled(table.read([piece]), table.read(list(table.done() - {piece})))) as current:
            # Valid reports always have both counts, so sums of differences are exact.
            gained = {"places": F.when(F.col("old_confirmed").isNull(), 1).otherwise(0)}
            gained |= {c: F.col(c) - F.coalesce(f"old_{c}", F.lit(0)) for c in ("confirmed", "deaths")}
            totals = current.groupBy("country_key", F.col("obs_date").alias("date")).agg(*[F.sum(value).alias(c) for c, value in gained.items()])
            changes.add(piece, totals)
            # Alerts: places reaching the threshold that were never alerted in an
            # earlier batch. Such a place had no row at the threshold before this
            # batch (it would have been alerted then), so all its qualifying rows
            # are among those that the batch brought.
            fresh = threshold_alerts(current, threshold)
            given = alerts.read().select(F.lower("country").alias("_ck"), F.lower("province").alias("_pk"))
            place = F.lower(fresh["country"]).eqNullSafe(given["_ck"]) & F.lower(fresh["province"]).eqNullSafe(given["_pk"])
            alerts.add(piece, fresh.join(given, place, "left_anti").select("*", number))

    writer = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _place_day_rows(spark: SparkSession, root: str) -> DataFrame:
    return latest_of_versions(_place_days(spark, root).read())


def stream_country_latest(spark: SparkSession, root: str) -> DataFrame:
    return country_latest(_place_day_rows(spark, root))


def stream_country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: the sum of all changes of every (country key, day)."""
    sums = [F.sum(c).alias(c) for c in ("places", "confirmed", "deaths")]
    return _changes(spark, root).read().groupBy("country_key", "date").agg(*sums)


def delivered_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as the stream delivered them, each place once, with the batch that sent it."""
    return _alerts(spark, root).read()


def stream_threshold_alerts(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """Per place, its first day at or above ``threshold`` over all reports received.

    Equal to the batch answer whatever the arrival order; a late report for
    an earlier day moves the day, while delivery stays once per place.
    """
    return threshold_alerts(_place_day_rows(spark, root), threshold)
