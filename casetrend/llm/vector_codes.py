"""Short codes for vectors: every part of a vector is replaced by the number of the nearest entry in a learned codebook.

The codebooks are fitted by Lloyd's algorithm. Parts live with the entry that
owns them, in tasks by (position, entry, salt). In each round, an entry moves to
the mean of its resident parts, which takes one small row per task and entry.
Then each task looks for parts that another entry is nearer to now. Only these
go through the shuffle to their new owner; all others stay where they are. The
salt deals the parts of a popular entry to several tasks.

Every round is written as a table, so a lost executor costs one round at most.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.llm.vector_search import quantize
from casetrend.sources.storage import work_dir

#: Parts of one entry that share a task.
TASK_PARTS = 1 << 20

PARTS = "id bigint, position int, entry int, salt int, part array<bigint>"


@dataclass
class Codebooks:
    """For each position in a vector: its entries, as an array of whole numbers (entries, width)."""

    books: list[np.ndarray]

    def nearest(self, positions: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part (ties to the lower one) and its squared distance."""
        entry, distance = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
        for position in np.unique(positions):
            own = positions == position
            apart = ((parts[own][:, None, :] - self.books[position]) ** 2).sum(axis=2)
            entry[own] = apart.argmin(axis=1)
            distance[own] = apart.min(axis=1)
        return entry, distance

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by position, entry and place, joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("part").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _assigned(books: Codebooks, moved: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the parts whose nearest entry is still their own, or the others (``moved``), under their new entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entry, _ = books.nearest(_column(batch, "position"), _matrix(batch))
                changed = entry != _column(batch, "entry")
                batch = batch.set_column(2, "entry", pa.array(entry))
                yield batch.filter(pa.array(changed == moved))

    return run


def _updated(members: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of its parts, rounded down. The driver gets one row per entry."""
    width = books.books[0].shape[1]
    sums = members.groupBy("position", "entry").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("sums"))
    moved = [book.copy() for book in books.books]
    for row in sums.collect():
        moved[row["position"]][row["entry"]] = [total // row["n"] for total in row["sums"]]
    return Codebooks(moved)


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[Codebooks, DataFrame]:
    """Codebooks for vectors (id, vector array<bigint>), and the vectors' parts as (id, position, entry, salt, part).

    Each codebook starts from the vectors with the smallest ids. An entry that no
    part is nearest to stays as it is. Vectors must have one length, a multiple
    of ``parts``.
    """
    spark = vectors.sparkSession
    first = np.array([row["vector"] for row in vectors.orderBy("id").limit(entries).collect()], dtype=np.int64)
    if not len(first):
        return Codebooks([]), spark.createDataFrame([], PARTS)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of length {first.shape[1]} can't be cut into {parts} equal parts")
    width = first.shape[1] // parts
    books = Codebooks([first[:, i * width : (i + 1) * width] for i in range(parts)])

    folder = posixpath.join(work_dir(spark), f"vector-codes-{uuid.uuid4().hex}")
    owner = ["position", "entry", "salt"]
    salts = 1 + vectors.count() // TASK_PARTS
    cut = F.array(*[F.struct(F.lit(i).alias("position"), F.slice("vector", i * width + 1, width).alias("part")) for i in range(parts)])
    # At first no entry owns any part, so all of them move once.
    arriving = vectors.select("id", F.inline(cut)).select(
        "id", "position", F.lit(-1).alias("entry"), F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"), "part"
    )
    arriving.mapInArrow(_assigned(books, moved=True), PARTS).repartition(*owner).write.parquet(f"{folder}/0")
    for turn in range(1, rounds + 1):
        members = spark.read.schema(PARTS).parquet(f"{folder}/{turn - 1}")
        books = _updated(members, books)
        staying = members.mapInArrow(_assigned(books, moved=False), PARTS)
        moving = members.mapInArrow(_assigned(books, moved=True), PARTS).repartition(*owner)
        staying.unionAll(moving).write.parquet(f"{folder}/{turn}")
    return books, spark.read.schema(PARTS).parquet(f"{folder}/{rounds}")


def encode(vectors: DataFrame, levels: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 for every usable row of (vec_id, embedding, label).

    A component x counts as floor(levels * x). ``code`` is the number of the
    nearest entry for each part, in two hexadecimal digits; ``error`` the squared
    distances from them, summed up, and ``label_error`` the sum of the errors of
    all vectors with that label (NULL is a label of its own). Vectors that are
    NULL, empty or hold NULL or a non-finite component are left out. Of several
    rows with one vec_id, the smallest vector and the smallest label count. An
    empty table gives an empty result.
    """
    usable = quantize(vectors, levels).groupBy("id").agg(F.min("vector").alias("vector"))
    books, members = fit(usable, parts, entries, rounds)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entry, distance = books.nearest(_column(batch, "position"), _matrix(batch))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("position"), pa.array(entry), pa.array(distance)], ["id", "position", "entry", "distance"])

    digits = "array_join(transform(array_sort(collect_list(struct(position, entry))), x -> lower(lpad(hex(x.entry), 2, '0'))), '')"
    coded = members.mapInArrow(measured, "id bigint, position int, entry int, distance bigint").groupBy(F.col("id").alias("vec_id")).agg(
        F.expr(digits).alias("code"), F.sum("distance").alias("error")
    )
    labels = vectors.groupBy("vec_id").agg(F.min("label").alias("label"))
    labelled = coded.join(labels, "vec_id")
    sums = labelled.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return labelled.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
