"""Hard negatives: vectors of another label that score close to, but below, an anchor's own best matches.

The candidates are written to Parquet in blocks. Within a label they follow a
Hilbert curve through space, so a block holds vectors that lie close together.
Each block carries a zone map: the least and the greatest value of every
component. From it, interval arithmetic bounds an anchor's scores in the whole
block. These bounds choose the blocks that are read for each anchor, and within
a task they end the search once no open block can improve the result.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.llm.vector_search import USABLE, products
from casetrend.sources.storage import work_dir

#: Vectors in a block, blocks that one task searches, anchors that it serves.
BLOCK_ROWS, TASK_BLOCKS, TASK_ANCHORS = 512, 64, 2048
#: Directions in space that the curve runs through, and bits for the place along each.
CURVE_AXES, CURVE_BITS = 8, 7

ROWS = "id bigint, label string, vector array<bigint>"
BLOCKS = "label string, width int, low array<bigint>, high array<bigint>, ids binary, vectors binary"


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers below 2**bits (Skilling 2004)."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns and reflections of ever smaller cubes
        for axis in range(len(x)):
            set_, rest = (x[axis] & bit) != 0, bit - 1
            swap = np.where(set_, 0, (x[0] ^ x[axis]) & rest)
            x[0] ^= np.where(set_, rest, swap)
            x[axis] ^= swap
        bit >>= 1
    for axis in range(1, len(x)):  # Gray code
        x[axis] ^= x[axis - 1]
    flip, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> b & 1)
    return place


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Each vector's place on the curve. Only its direction counts, so no range of values has to be known."""
    axes = np.random.default_rng(0).choice([-1.0, 1.0], (vectors.shape[1], CURVE_AXES))
    along = vectors @ axes / np.maximum(np.linalg.norm(vectors.astype(np.float64), axis=1), 1)[:, None]
    cells = np.clip((along + 2.5) / 5 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_place(cells.astype(np.int64), CURVE_BITS)


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    frame = batch.to_pandas()
    for _, same in frame.groupby(frame["vector"].str.len(), sort=False):
        yield same, np.stack(same["vector"]).astype(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for same, matrix in _by_width(batch):
            yield pa.RecordBatch.from_pandas(same.assign(key=curve_keys(matrix)), preserve_index=False)


def _packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs up to ``size`` neighbouring rows of one label into a block; a repeated row counts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, matrix in _by_width(batch):
                same = same.reset_index(drop=True)
                for label, own in same.groupby("label", sort=False):
                    _, first = np.unique(np.column_stack([own["id"], matrix[own.index]]), axis=0, return_index=True)
                    order = own.index[np.sort(first)]
                    for start in range(0, len(order), size):
                        rows = order[start : start + size]
                        part = matrix[rows]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "label": [label],
                                "width": pa.array([part.shape[1]], pa.int32()),
                                "low": [part.min(axis=0)],
                                "high": [part.max(axis=0)],
                                "ids": [same["id"][rows].to_numpy(np.int64).tobytes()],
                                "vectors": [part.tobytes()],
                            }
                        )

    return run


def write_blocks(rows: DataFrame, path: str, size: int = BLOCK_ROWS) -> DataFrame:
    """The rows (id, label, vector) as blocks in curve order, written to Parquet with a number each.

    Rows are dealt by label, place and id, so neither a large label nor many
    equal vectors end up in one task.
    """
    keyed = rows.mapInArrow(_keyed, f"{ROWS}, key bigint")
    ordered = keyed.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id")
    ordered.select("id", "label", "vector").mapInArrow(_packed(size), BLOCKS).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can reach in each block, by interval arithmetic."""
    a, low, high = (x.astype(np.float64) for x in (anchors, low, high))
    up, down = np.maximum(a, 0), np.minimum(a, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1e-9 * (np.abs(a) @ np.maximum(np.abs(low), np.abs(high)).T)
    return least - slack, most + slack


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, np.int64).reshape(-1, row.width)


class Best:
    """The k best (score, id) of a number of searches; equal scores rank by id."""

    def __init__(self, searches: int, k: int):
        self.scores = np.full((searches, k), np.iinfo(np.int64).min)
        self.ids = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates of one search."""
        good = scores >= self.scores[search, -1]
        scores, ids = np.r_[self.scores[search], scores[good]], np.r_[self.ids[search], ids[good]]
        order = np.lexsort((ids, ~scores))[: self.scores.shape[1]]
        self.scores[search], self.ids[search] = scores[order], ids[order]

    def rows(self, **keys: np.ndarray) -> pd.DataFrame:
        found, place = np.nonzero(self.ids < np.iinfo(np.int64).max)
        return pd.DataFrame({**{n: k[found] for n, k in keys.items()}, "id": self.ids[found, place], "score": self.scores[found, place]})


def _positives(k: int):
    """Searches a task's blocks for each anchor's best rows of its own label."""

    def run(anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        best = Best(len(anchors), k)
        for label, own in anchors.reset_index(drop=True).groupby("label"):
            same = blocks[blocks["label"] == label]
            if same.empty:
                continue
            queries, ids = _matrix(own["vector"]), own["id"].to_numpy()
            _, most = score_bounds(queries, _matrix(same["low"]), _matrix(same["high"]))
            for b in np.argsort(-most.max(axis=0)):
                open_ = np.flatnonzero(most[:, b] >= best.scores[own.index, -1])
                if len(open_):
                    names, vectors = _unpacked(same.iloc[b])
                    for i, scores in zip(open_, products(queries[open_], vectors), strict=True):
                        other = names != ids[i]
                        best.add(own.index[i], scores[other], names[other])
        return best.rows(anchor=anchors["id"].to_numpy())

    return run


def _windows(anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of a negative, per positive of each anchor (an anchor with fewer repeats its last)."""
    scores = anchors["positive_scores"].to_list()
    wide = max(map(len, scores))
    p = np.array([[*s, *[s[-1]] * (wide - len(s))] for s in scores], dtype=np.int64)
    return -((-anchors["least"].to_numpy()[:, None] * p) // 100), anchors["most"].to_numpy()[:, None] * p // 100


def _chosen(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks of other labels in which some anchor's window can hold a row."""
    if anchors.empty or zones.empty:
        return pd.DataFrame({"block": np.array([], np.int64)})
    low, high = _windows(anchors)
    least, most = score_bounds(_matrix(anchors["vector"]), _matrix(zones["low"]), _matrix(zones["high"]))
    other = anchors["label"].to_numpy()[:, None] != zones["label"].to_numpy()
    hit = np.zeros(len(zones), bool)
    for i in range(low.shape[1]):
        window = low[:, i, None] <= high[:, i, None]
        hit |= (window & other & (least <= high[:, i, None]) & (most >= low[:, i, None])).any(axis=0)
    return pd.DataFrame({"block": zones["block"].to_numpy()[hit]})


def _negatives(k: int):
    """Searches a task's blocks for each positive's best rows of other labels within its window."""

    def run(anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor", "positive", "positive_score", "id", "score"]
        if anchors.empty or blocks.empty:
            return pd.DataFrame({n: np.array([], np.int64) for n in names})
        anchors = anchors.reset_index(drop=True)
        low, high = _windows(anchors)
        wide = low.shape[1]
        best = Best(low.size, k)
        queries, labels = _matrix(anchors["vector"]), anchors["label"].to_numpy()
        least, most = score_bounds(queries, _matrix(blocks["low"]), _matrix(blocks["high"]))
        for b in np.argsort(-most.max(axis=0)):
            kth = best.scores[:, -1].reshape(-1, wide)
            reach = (least[:, b, None] <= high) & (np.minimum(most[:, b, None], high) >= np.maximum(low, kth)) & (low <= high)
            open_ = np.flatnonzero(reach.any(axis=1) & (labels != blocks["label"].iloc[b]))
            if len(open_):
                ids, vectors = _unpacked(blocks.iloc[b])
                for i, scores in zip(open_, products(queries[open_], vectors), strict=True):
                    for j in np.flatnonzero(reach[i]):
                        inside = (scores >= low[i, j]) & (scores <= high[i, j])
                        if inside.any():
                            best.add(i * wide + j, scores[inside], ids[inside])
        # Repeats of an anchor's last positive stand in for missing ones and are dropped here.
        real = np.array([[j < len(p) for j in range(wide)] for p in anchors["positives"]]).ravel()
        best.ids[~real] = np.iinfo(np.int64).max
        pad = [[[*v, *[0] * (wide - len(v))] for v in anchors[c]] for c in ("positives", "positive_scores")]
        positives, scores = (np.array(p, dtype=np.int64).ravel() for p in pad)
        return best.rows(anchor=np.repeat(anchors["id"].to_numpy(), wide), positive=positives, positive_score=scores)[names]

    return run


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best rows of each key, with their rank. Tasks have left k each at most."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of the best hard negatives.

    ``rows`` and ``anchors`` have id, label and vector (array<bigint>), none of
    them NULL. The score is the inner product. An anchor's positives are its best
    other rows of the same label. For each of them, the negatives are the best
    rows of other labels that score from ``least`` to ``most`` percent of what the
    positive scores. Equal scores rank by id; a row that is repeated exactly
    counts once. Fewer come back where fewer exist, so a positive with a score
    below 0 has none. Only vectors of equal length are compared.
    """
    spark = rows.sparkSession
    folder = posixpath.join(work_dir(spark), f"hard-negatives-{uuid.uuid4().hex}")
    as_rows = ["id", F.col("label").cast("string").alias("label"), "vector"]
    blocks = write_blocks(rows.select(*as_rows), f"{folder}/blocks", block_rows)
    anchors = anchors.select(*as_rows).distinct().withColumn("width", F.size("vector"))
    groups, parts = 1 + anchors.count() // TASK_ANCHORS, 1 + blocks.count() // TASK_BLOCKS
    anchors = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    part = F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part")
    every_part, every_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, groups))
    keys = ["width", "group", "part"]

    asked = anchors.withColumn("part", every_part).groupBy(keys)
    stored = blocks.withColumn("part", part).withColumn("group", every_group)
    found = asked.cogroup(stored.groupBy(keys)).applyInPandas(_positives(positives), "anchor bigint, id bigint, score bigint")
    best = _first(found, ["anchor"], positives).groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("p"))
    best = best.select(F.col("anchor").alias("id"), F.col("p.id").alias("positives"), F.col("p.score").alias("positive_scores"))
    limits = [F.lit(least).cast("bigint").alias("least"), F.lit(most).cast("bigint").alias("most")]
    anchors.join(best, "id").select("*", *limits).write.parquet(f"{folder}/anchors")
    asked = spark.read.parquet(f"{folder}/anchors").withColumn("part", every_part).groupBy(keys)

    # Only the zone maps are read to choose blocks, and only chosen blocks are sent to the anchors.
    zones = blocks.select("block", "label", "width", "low", "high", part).withColumn("group", every_group)

    def choose(key: tuple, own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _chosen(own, others).assign(group=key[1], part=key[2])

    chosen = asked.cogroup(zones.groupBy(keys)).applyInPandas(choose, "block bigint, group int, part int")
    read = blocks.join(chosen, "block")
    found = asked.cogroup(read.groupBy(keys)).applyInPandas(_negatives(negatives), "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    return _first(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def labelled_vectors(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """id, label and floor(levels * x) of each component x; rows without a label or a usable vector are left out."""
    return vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {USABLE}").selectExpr(
        "vec_id AS id", "label", f"transform(embedding, x -> floor({levels} * double(x))) AS vector"
    )
