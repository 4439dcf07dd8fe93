"""Documents whose sets of five-word runs overlap to a Jaccard similarity of 0.8 or more.

Exact copies are reduced to one text first. MinHash signatures, cut into
bands, bring similar texts together: those that share a band, directly or
through others, form a candidate group. Within a group every pair is compared
on the full sets. A large group is split into blocks, and each pair of blocks
is a piece of work of its own, so no task holds a whole group and no row is
made per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.llm.batches import map_texts
from casetrend.llm.words import mix, ngram_hashes, per_text, split_words
from casetrend.operators.graph import stars
from casetrend.sources.storage import work_dir

GRAM_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
#: Hashes in a signature, at most.
SIGNATURE = 128
#: Five-word runs in one block of a candidate group, about.
BLOCK_GRAMS = 200_000


def banding(similarity: float, recall: float, hashes: int = SIGNATURE) -> tuple[int, int]:
    """Bands and rows: the most rows a band can have so that a pair of that similarity shares one with that probability."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            while 1 - (1 - similarity**rows) ** (bands - 1) >= recall:
                bands -= 1
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def signatures(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """doc_id, two hashes of the whole sequence of words, number of n-grams, and one hash per band."""
    bands, rows = banding(similarity, recall)
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(texts: pa.Array) -> list:
        words = split_words(texts)
        grams, counts = ngram_hashes(words.hashes, words.counts, GRAM_WORDS)
        place = (np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64)
        first = per_text(mix(grams + place), counts, np.add)
        second = per_text(mix(grams ^ (place * np.uint64(0x9E3779B97F4A7C15))), counts, np.add)
        made = np.zeros((len(texts), bands), np.uint64)
        for k, factor in enumerate(factors):
            made[:, k // rows] = mix(made[:, k // rows] + per_text(grams * factor, counts, np.minimum))
        made = mix(made + np.arange(bands, dtype=np.uint64)).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands, made.ravel())
        return [first.view(np.int64), second.view(np.int64), counts, lists]

    return map_texts(docs, run, "first bigint, second bigint, grams bigint, bands array<bigint>")


def similar(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> np.ndarray:
    """Whether each pair of sets is similar: those of left with each other, or with those of right."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets], np.float64)
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = seen > 1
    column = np.cumsum(shared) - 1
    owner, gram = owner[shared[gram]], column[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    split, width = len(left), max(256, (1 << 22) // len(sets))
    common = np.zeros((split, len(right) if right else split))
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(gram, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[low:high], gram[low:high] - start] = 1
        common += has[:split] @ (has[split:] if right else has).T
    whole = sizes[:split, None] + (sizes[split:] if right else sizes) - common
    return common >= similarity * whole - 1e-9


def compare(rows: list[dict], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the documents of one piece of work: id, links found here, and the smallest id that chains of them reach."""
    first = min(r["side"] for r in rows)
    left, right = [r for r in rows if r["side"] == first], [r for r in rows if r["side"] != first]
    names = np.array([r["id"] for r in [*left, *right]], np.int64)
    linked = np.zeros((len(rows), len(rows)), bool)
    sets = [[np.frombuffer(r["set"], np.uint64) for r in side] for side in (left, right)]
    if right:
        linked[: len(left), len(left) :] = similar(*sets, similarity)
        linked |= linked.T
    elif rows[0]["inner"]:
        linked = similar(sets[0], None, similarity)
        np.fill_diagonal(linked, False)
    reached, before = names, None
    while before is None or (reached != before).any():
        before = reached
        reached = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1))
    return names, linked.sum(axis=1), reached


def link_groups(pieces: DataFrame, similarity: float) -> DataFrame:
    """Compare each piece of work: rows (piece, inner, side, id, set) to rows (id, links, least)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compare(rows, similarity)], ["id", "links", "least"])

        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["piece"] != held[0]["piece"]:
                    yield made(held)
                    held = []
                held.append(row)
        if held:
            yield made(held)

    return pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(run, "id bigint, links bigint, least bigint")


def classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, links and copy_of.

    ``copy_of`` is the smallest doc_id with the same words in the same order,
    ``links`` the number of different texts that are similar to this one, and
    ``class_id`` the smallest doc_id that chains of copies and links reach.
    Texts of one to four words count as a single run; those without words are
    copies of each other. Rows without a doc_id are left out.
    """
    work_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = signatures(docs, similarity, recall).checkpoint()
    copies = signed.groupBy("first", "second", "grams").agg(F.min("doc_id").alias("copy_of"), F.any_value("bands").alias("bands")).checkpoint()
    banded = copies.where("grams > 0").select(F.explode("bands").alias("band"), F.col("copy_of").alias("id"))
    near = banded.groupBy("band").agg(F.min("id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    groups = stars(banded.join(near, "band").select(F.col("id").alias("src"), "dst"))
    groups = groups.unionAll(groups.select(F.col("component").alias("v"), "component").distinct())

    sized = groups.join(copies.select(F.col("copy_of").alias("v"), "grams"), "v")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("grams") / BLOCK_GRAMS).alias("blocks"))
    placed = sized.join(blocks, "component").select("v", "component", "blocks", F.pmod(F.xxhash64("v"), "blocks").alias("side"))
    sets = map_texts(docs.join(placed, docs["doc_id"] == placed["v"], "left_semi"), gram_sets, "set binary")
    pieces = (
        placed.join(sets, placed["v"] == sets["doc_id"])
        .select("v", "component", "side", "set", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("component", F.least("side", "other"), F.greatest("side", "other")).alias("piece"), (F.col("side") == F.col("other")).alias("inner"), "side", F.col("v").alias("id"), "set")
    )
    linked = link_groups(pieces, similarity).checkpoint()
    joined = stars(linked.where("least < id").select(F.col("id").alias("src"), F.col("least").alias("dst")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        signed.join(copies.select("first", "second", "grams", "copy_of"), ["first", "second", "grams"])
        .join(joined.withColumnRenamed("v", "copy_of"), "copy_of", "left")
        .join(links.withColumnRenamed("id", "copy_of"), "copy_of", "left")
        .select("doc_id", F.coalesce("component", "copy_of").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copy_of")
    )


def gram_sets(texts: pa.Array) -> list:
    """The distinct n-grams of each text, as sorted 64-bit hashes."""
    words = split_words(texts)
    grams, counts = ngram_hashes(words.hashes, words.counts, GRAM_WORDS)
    return [[np.unique(part).tobytes() for part in np.split(grams, np.cumsum(counts)[:-1])]]
