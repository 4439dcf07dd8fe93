"""Benchmark passages in documents, by greedy string tiling.

Every run of five words that a document shares with a benchmark item is a
seed, found by rolling hash. For each document and item, the longest match of
words that are still free is marked, again and again, until no seed is left.
The marked share of the item is its coverage, whatever order its parts stand in.
"""

from __future__ import annotations

import posixpath
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.llm.batches import map_texts
from casetrend.llm.words import ngram_hashes, split_words
from casetrend.sources.storage import work_dir

#: Words in a seed, and the share of an item's words from which a document counts as contaminated.
SEED_WORDS, COVERAGE = 5, 0.5
#: Bytes of benchmark text that travel to the executors at once; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20
FILTER_BITS = 22


def tile(at: np.ndarray, of: np.ndarray, size: int) -> int:
    """Marked words of an item of ``size`` words, given seeds by their place in the text and in the item."""
    order = np.lexsort((at, at - of))
    at, of = at[order], of[order]
    marked = 0
    while len(at):
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(of) != 1)) + 1
        starts = np.append(0, breaks)
        lengths = np.diff(np.append(starts, len(at)))
        k = int(np.argmax(lengths))
        i, j, n = at[starts[k]], of[starts[k]], lengths[k] + SEED_WORDS - 1
        marked += int(n)
        free = ((at + SEED_WORDS <= i) | (at >= i + n)) & ((of + SEED_WORDS <= j) | (of >= j + n))
        at, of = at[free], of[free]
    return min(marked, size)


class Seeds:
    """Seeds of all items of one pass, sorted by hash."""

    def __init__(self, ids: list, texts: pa.Array):
        words = split_words(texts)
        grams, counts = ngram_hashes(words.hashes, words.counts, SEED_WORDS)
        place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
        long = np.repeat(words.counts >= SEED_WORDS, counts)
        order = np.flatnonzero(long)[np.argsort(grams[long], kind="stable")]
        self.ids, self.sizes = ids, words.counts
        self.hashes, self.item, self.place = grams[order], np.repeat(np.arange(len(ids)), counts)[order], place[order]
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, texts: pa.Array, coverage: float) -> list[list[dict]]:
        words = split_words(texts)
        grams, counts = ngram_hashes(words.hashes, words.counts, SEED_WORDS)
        ends = np.cumsum(counts)
        hits = np.flatnonzero(self.likely[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, grams[hits], side) for side in ("left", "right"))
        hits, low, many = hits[high > low], low[high > low], (high - low)[high > low]
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        text = np.searchsorted(ends, hits, "right")
        for t in np.unique(text):
            own = np.flatnonzero(text == t)
            seed = np.repeat(low[own], many[own]) + np.arange(many[own].sum()) - np.repeat(np.cumsum(many[own]) - many[own], many[own])
            at = np.repeat(hits[own], many[own])
            for item in np.unique(self.item[seed]):
                same = self.item[seed] == item
                share = tile(at[same], self.place[seed[same]], self.sizes[item]) / self.sizes[item]
                if share >= coverage:
                    found[t].append({"item_id": self.ids[item], "coverage": float(share)})
        return found


def find(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """doc_id, item_id and coverage for each benchmark item that a document holds to that share at least.

    Items of fewer than five words have no seed and are never found. NULL
    counts as an empty text. Equal items are all reported.
    """
    spark, kind = docs.sparkSession, benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("text != ''")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // PASS_BYTES

    folder, columns = posixpath.join(work_dir(spark), f"benchmark-leaks-{uuid.uuid4().hex}"), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {kind}, coverage double"
    # One pass after the other, so the driver holds the seeds of one at a time.
    for number in range(passes):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        seeds = spark.sparkContext.broadcast(Seeds(table["item_id"].to_pylist(), table["text"].combine_chunks().cast(pa.string())))
        shape = pa.list_(pa.struct([("item_id", table.schema.field("item_id").type), ("coverage", pa.float64())]))
        found = map_texts(docs, lambda texts: [pa.array(seeds.value.find(texts, coverage), shape)], f"found array<struct<item_id: {kind}, coverage: double>>")
        found.selectExpr("doc_id", "inline(found)").write.parquet(f"{folder}/pass={number}")
        seeds.destroy()
    return spark.read.schema(f"{columns}, pass int").parquet(folder).drop("pass")
