"""Exact search for the vectors with the highest inner product.

Rows lie in blocks by range of id. A block keeps its vectors and, for each
component, its largest and smallest value. For a query these sum up to a bound
on every score in the block. Blocks are scored in order of their bounds until
the next bound falls below the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block; blocks that one task searches; queries that it answers.
BLOCK_ROWS, TASK_BLOCKS, TASK_QUERIES = 256, 32, 4096

#: A vector that can be compared: with components, all of them finite.
USABLE = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"


def quantize(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """id and floor(levels * x) of each component x; vectors that are NULL, empty or hold NULL or a non-finite component are left out."""
    return vectors.where(f"vec_id IS NOT NULL AND {USABLE}").selectExpr("vec_id AS id", f"transform(embedding, x -> floor({levels} * double(x))) AS vector")


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Runs of up to ``size`` rows of neighbouring id and equal length, as (width, ids, vectors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for width, same in frame.groupby(frame["vector"].str.len()):
                for start in range(0, len(same), size):
                    part = same.iloc[start : start + size]
                    ids, matrix = part["id"].to_numpy(np.int64), np.stack(part["vector"]).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"width": [width], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()]})

    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "width bigint, ids binary, vectors binary")


def unpack(frame: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(i, np.int64), np.frombuffer(v, np.int64).reshape(-1, w)) for w, i, v in zip(frame["width"], frame["ids"], frame["vectors"], strict=True)]


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, in floating point where that is exact."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def search_blocks(ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the k best of each query in these blocks."""
    high, low = (np.stack([how(v, axis=0) for _, v in blocks]).astype(np.float64) for how in (np.max, np.min))
    q = queries.astype(np.float64)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    bounds += 1e-9 * np.abs(bounds)
    order = np.argsort(-bounds, axis=1)
    scores = np.full((len(ids), k), np.iinfo(np.int64).min)
    names = np.full((len(ids), k), np.iinfo(np.int64).max)
    for turn in range(len(blocks)):
        chosen = order[:, turn]
        open_ = bounds[np.arange(len(ids)), chosen] >= scores[:, -1]
        if not open_.any():
            break
        for b in np.unique(chosen[open_]):
            own = np.flatnonzero(open_ & (chosen == b))
            found = products(queries[own], blocks[b][1])
            row, column = np.nonzero((found >= scores[own, -1][:, None]) & (blocks[b][0] != ids[own][:, None]))
            row, score, name = np.r_[row, np.repeat(np.arange(len(own)), k)], np.r_[found[row, column], scores[own].ravel()], np.r_[blocks[b][0][column], names[own].ravel()]
            rank = np.lexsort((name, ~score, row))
            row = row[rank]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            best = place < k
            scores[own[row[best]], place[best]], names[own[row[best]], place[best]] = score[rank][best], name[rank][best]
    real = names < np.iinfo(np.int64).max
    return np.repeat(ids, k)[real.ravel()], names[real], scores[real]


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors of each query.

    Both inputs have id and vector (array<bigint>). A vector never answers a
    query of its own id, and only vectors of equal length are compared. Equal
    scores rank by id. Fewer rows come back where fewer vectors exist.
    """
    asked, stored = pack(queries, TASK_QUERIES), pack(vectors, BLOCK_ROWS)
    total = [x.count() for x in (queries, vectors)]
    groups = [1 + total[0] // TASK_QUERIES, 1 + total[1] // (BLOCK_ROWS * TASK_BLOCKS)]
    # Each task pairs one share of the queries with one share of the blocks.
    asked = asked.withColumn("row", F.pmod(F.xxhash64("ids"), F.lit(groups[0])).cast("int")).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(groups[1] - 1))))
    stored = stored.withColumn("column", F.pmod(F.xxhash64("ids"), F.lit(groups[1])).cast("int")).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(groups[0] - 1))))

    def answer(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        blocks = unpack(others)
        found = [search_blocks(ids, matrix, blocks, k) for ids, matrix in unpack(own)]
        return pd.DataFrame({n: np.concatenate(x) for n, x in zip(("query_id", "vec_id", "score"), zip(*found, strict=True), strict=True)})

    keys = ["width", "row", "column"]
    best = asked.groupBy(keys).cogroup(stored.groupBy(keys)).applyInPandas(answer, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
