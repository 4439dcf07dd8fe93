"""Reports published again and again, with every edition kept.

Each edition has a folder of its own, named for its day, that holds the state
rates, the state timeline and the country report as they were delivered. The
table ``changes`` beside them tells how many rows of each report differ from the
edition before. An edition is finished once it stands there.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrend.plans.exports import deliver
from casetrend.sources.storage import file_exists

CHANGES = "edition date, report string, rows bigint, added bigint, removed bigint"


def edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished edition under ``folder`` and report: its rows, and those gained and lost since the edition before."""
    path = posixpath.join(folder, "changes")
    return spark.read.schema(CHANGES).parquet(path) if file_exists(spark, path) else spark.createDataFrame([], CHANGES)


def row_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """One row: the number of rows in ``now``, and of those added and removed since ``before``.

    Whole rows are compared, NULL equal to NULL, and repeats count: a row held
    twice before and three times now adds one. A changed row is one removed and
    one added. Equal rows are counted ahead of the only shuffle of both tables.
    """
    sides = [rows.select(F.struct("*").alias("row"), F.lit(n).alias("now"), F.lit(1 - n).alias("before")) for n, rows in ((1, now), (0, before))]
    counted = sides[0].unionAll(sides[1]).groupBy("row").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sums = {"rows": "now", "added": "greatest(now - before, 0)", "removed": "greatest(before - now, 0)"}
    return counted.agg(*[F.expr(f"coalesce(sum({value}), 0)").alias(name) for name, value in sums.items()])


def publish_edition(spark: SparkSession, day: dt.date, rates: DataFrame, timeline: DataFrame, report: DataFrame, folder: str) -> None:
    """Deliver the three reports as the edition of ``day`` under ``folder``, and note what changed.

    A finished edition is left as it is. Of one that was stopped, only the missing
    reports are written. It is compared with the last finished edition before
    ``day``, whose reports must have the same columns; in the first one every row
    is added. The views of the reports show the edition published last.
    """
    finished = [row["edition"] for row in edition_changes(spark, folder).select("edition").distinct().collect()]
    if day in finished:
        return
    last = max((d for d in finished if d < day), default=None)
    # Delivering to a finished edition writes nothing and opens what is there.
    former = deliver(spark, rates, timeline, report, posixpath.join(folder, last.isoformat())) if last else {}
    changes = []
    for name, (_, rows) in deliver(spark, rates, timeline, report, posixpath.join(folder, day.isoformat())).items():
        found = row_changes(rows, former[name][1] if last else rows.limit(0))
        changes.append(found.select(F.lit(day).alias("edition"), F.lit(name).alias("report"), "rows", "added", "removed"))
    # One small file, so that an edition is noted whole or not at all.
    reduce(DataFrame.unionAll, changes).coalesce(1).write.mode("append").parquet(posixpath.join(folder, "changes"))
