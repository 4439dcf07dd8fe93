"""Tables that are built piece by piece and survive a stop at any point.

Nothing that was written is ever changed or removed. Each write goes to a
folder of its own, and one log entry, written last, makes it part of the table.
A stop before the entry leaves the table as it was, and a rerun skips the pieces
that the log names.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetrend.sources.storage import file_exists

LOG = "number bigint, piece string, folder string, parts array<string>"


class StepTable:
    """A Parquet table under ``root``, to which one writer at a time adds pieces.

    Without ``partition`` the pieces add up, and a piece written again replaces
    its former self. With it, each piece brings new versions of the partitions
    that it touches, which replace the older versions. Superseded folders stay
    on disk, so that running readers are not disturbed.

    The log is read once, when it is first needed. To see what another writer
    has added since, make a new StepTable.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, partition: str | None = None):
        self.spark, self.partition = spark, partition
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.data, self.log = posixpath.join(root, "data"), posixpath.join(root, "log")
        self.known: list[Row] | None = None

    def entries(self) -> list[Row]:
        """The log, oldest entry first: one small row per piece."""
        if self.known is None:
            found = self.spark.read.schema(LOG).parquet(self.log).collect() if file_exists(self.spark, self.log) else []
            self.known = sorted(found, key=lambda entry: entry["number"])
        return self.known

    def done(self) -> set[str]:
        return {entry["piece"] for entry in self.entries()}

    def read(self, parts: list | None = None) -> DataFrame:
        """The current rows, or those of the named partitions only (None names the NULL partition)."""
        newest = {part: entry["folder"] for entry in self.entries() for part in entry["parts"] if parts is None or part in parts}
        if not newest:
            return self.spark.createDataFrame([], self.schema)
        folders = [posixpath.join(self.data, f"version={folder}") for folder in sorted(set(newest.values()))]
        stored = StructType([*self.schema.fields]).add("version", "string")
        rows = self.spark.read.schema(stored).option("basePath", self.data).parquet(*folders)
        if self.partition:
            current = [folder if part is None else f"{folder}/{part}" for part, folder in newest.items()]
            rows = rows.where(F.concat_ws("/", "version", F.col(self.partition).cast("string")).isin(current))
        return rows.select(self.schema.names)

    def add(self, piece: str, rows: DataFrame, parts: list | None = None, dealt: bool = False) -> None:
        """Write ``rows`` as one piece; ``parts`` lists the partitions that it replaces.

        ``dealt`` says that each task already holds rows of few partitions.
        """
        folder, number = uuid.uuid4().hex, len(self.entries())
        target = posixpath.join(self.data, f"version={folder}")
        if self.partition:
            # Few files per partition, and several tasks for a large one.
            rows = rows if dealt else rows.hint("rebalance", F.col(self.partition))
            rows.write.partitionBy(self.partition).parquet(target)
        else:
            rows.write.parquet(target)
        parts = [piece] if parts is None else parts
        names = F.array(*[F.lit(part) for part in parts]).cast("array<string>")
        entry = self.spark.range(0, 1, 1, 1).select(F.lit(number).cast("bigint").alias("number"), F.lit(piece).alias("piece"), F.lit(folder).alias("folder"), names.alias("parts"))
        entry.write.mode("append").parquet(self.log)
        self.known = [*self.entries(), Row(number=number, piece=piece, folder=folder, parts=parts)]

    def merge(self, piece: str, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame], keys: list[Column] | None = None) -> list:
        """Upsert ``incoming`` and return the partitions that it touched, as text.

        ``combine`` maps the current rows of these partitions and the incoming
        ones to the merged rows. The list is as short as the table has
        partitions, and lets the scan read no others.

        If ``combine`` groups by the partition and ``keys``, name them. Rows are then
        dealt in that order, and one shuffle serves both to group and to write them.
        """
        parts = [row[0] for row in incoming.select(F.col(self.partition).cast("string")).distinct().collect()]
        rows = self.read(parts).unionByName(incoming)
        if keys:
            rows = rows.repartitionByRange(self.partition, *keys)
        self.add(piece, combine(rows), parts, dealt=bool(keys))
        return parts


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` in the executors' memory or on their disks while several steps use them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
