"""Alerts for places that stop reporting, from an unbounded stream of reports.

The stream keeps one row per place with the days that it has reported, so each
micro-batch costs as much as there are places, however many reports came before.
Reports may arrive in any order and as late as they like: no watermark drops
them. Adding a day that is already there changes nothing, so a micro-batch that
Spark replays after a stop does no harm.

Alerts go to a log of their own. An entry stands for a place and the last report
before its silence. It is written once and never changed, even if a late report
shows that there was no silence.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrend.operators.merge import StepTable
from casetrend.plans.history import report_days, silences

PLACE = ["country_key", "province_key"]


def _places(spark: SparkSession, root: str) -> StepTable:
    return StepTable(spark, posixpath.join(root, "places"), "country_key string, province_key string, days array<date>")


def _alerts(spark: SparkSession, root: str) -> StepTable:
    schema = "country_key string, province_key string, last_report date, missing_days int, _batch bigint"
    return StepTable(spark, posixpath.join(root, "alerts"), schema)


def run_silence_stream(stream: DataFrame, root: str, silent_days: int = 14, available_now: bool = True):
    """Keep the reported days and the alert log under ``root`` up to date with ``stream``.

    With ``available_now`` the query handles everything present and stops;
    otherwise it keeps running, and the caller owns the query handle.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        session, piece = batch.sparkSession, f"batch {batch_id}"
        places, alerts = _places(session, root), _alerts(session, root)
        if piece in alerts.done():
            return  # finished before a stop
        if piece not in {entry["piece"] for entry in places.entries()}:
            both = places.read().unionByName(report_days(batch))
            merged = both.groupBy(*PLACE).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"))
            places.add(piece, merged, ["all"])
        found = silences(places.read(), silent_days)
        given = alerts.read().select(*[F.col(c).alias(f"_{c}") for c in (*PLACE, "last_report")])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*PLACE, "last_report")]
        fresh = found.join(given, same, "left_anti")
        alerts.add(piece, fresh.select(*PLACE, "last_report", "missing_days", F.lit(batch_id).cast("bigint").alias("_batch")))

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_silent_places(spark: SparkSession, root: str, silent_days: int = 14) -> DataFrame:
    """All silences that the reports received so far show; late reports can shorten, split or remove one."""
    return silences(_places(spark, root).read(), silent_days)


def delivered_silences(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as they were delivered, with the micro-batch that sent each."""
    return _alerts(spark, root).read()
