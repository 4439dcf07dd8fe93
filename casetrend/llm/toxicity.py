"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, yet what makes one toxic is usually a
single sentence. Each sentence gets a probability from its words, and the
document's is that at least one sentence is toxic (noisy-or). Only sentences that
are more likely toxic than not add up, so the many slight doubts of a long clean
text don't. A document without such a sentence scores as its worst one does.
Training goes through that combination, so the document labels teach the
sentence model, which then also says where the offending sentences are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.llm.batches import map_texts, pick
from casetrend.llm.words import WORD_BYTE, Words, mix, split_words

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 8000
#: Words are told apart by this many bits of their hash.
WORD_BITS = 20

ENDS_SENTENCE = np.zeros(256, bool)
ENDS_SENTENCE[list(b".!?\n")] = True


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two slots for each word, the sentence that it is in, and the text that each sentence is in.

    One slot stands for the word, the other for its first four bytes, which
    inflected and derived forms share. Only sentences that hold a word count.
    """
    stem, inside = np.zeros(len(words.starts), np.uint64), np.ones(len(words.starts), bool)
    data = np.append(words.data, np.zeros(4, np.uint8))
    for k in range(4):
        byte = data[words.starts + k]
        inside &= WORD_BYTE[byte]
        stem = stem * np.uint64(256) + np.where(inside, byte, 0).astype(np.uint64)
    slots = np.column_stack([words.hashes, mix(stem)]) >> np.uint64(64 - WORD_BITS)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    ends = np.cumsum(ENDS_SENTENCE[words.data])[words.starts]
    opens = np.ones(len(slots), bool)
    opens[1:] = (ends[1:] != ends[:-1]) | (owner[1:] != owner[:-1])
    return slots.astype(np.int64), np.cumsum(opens) - 1, owner[opens]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by word slot
    bias: float

    def logits(self, slots: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        word, side = np.nonzero(self.weights[slots])
        told = np.unique(sentence[word] << WORD_BITS | slots[word, side])  # a repeated word tells nothing more
        return np.bincount(told >> WORD_BITS, self.weights[told & ((1 << WORD_BITS) - 1)], sentence[-1] + 1) + self.bias

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Score of each text, and the first and last character of each sentence more likely toxic than not."""
        words = split_words(texts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(words.hashes):
            return np.zeros(len(texts)), pa.array(found, OFFENDING)
        slots, sentence, owner = sentences(words)
        z = self.logits(slots, sentence)
        score = np.zeros(len(texts))
        np.maximum.at(score, owner, sigmoid(z))
        score = np.maximum(score, -np.expm1(-np.bincount(owner, np.where(z > 0, softplus(z), 0), len(texts))))
        if (z > 0).any():
            # Lower-casing keeps the number of characters in all but a few rare letters.
            character = np.cumsum((words.data & 0xC0) != 0x80)
            first = np.searchsorted(sentence, np.arange(len(z)))
            stops = np.flatnonzero(ENDS_SENTENCE[words.data])
            for k in np.flatnonzero(z > 0):
                begin, text = words.starts[first[k]], owner[k]
                after = np.searchsorted(stops, begin)
                end = min(stops[after] if after < len(stops) else len(words.data), words.offsets[text + 1])
                before = character[words.offsets[text]]
                found[text].append({"first": character[begin] - before, "last": character[end - 1] - before, "p": float(sigmoid(z[k]))})
        return score, pa.array(found, OFFENDING)


OFFENDING = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("p", pa.float64())]))


def fit_rows(word: np.ndarray, sentence: np.ndarray, owner: np.ndarray, plain: np.ndarray, toxic: np.ndarray, width: int, steps: int = 1000, sparsity: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights of ``width`` telling words, and the bias. An L1 penalty leaves weight only where it helps.

    ``word`` and ``sentence`` say which sentences hold which words, ``owner``
    which document each of them is in, and ``plain`` how many sentences without
    a telling word each document has: those all count alike. In the first half of
    the steps every sentence counts, so that all words can show what they tell.
    """
    w, bias, scale = np.zeros(width), -6.0, np.full(width, 1e-8)
    for step in range(steps):
        z = np.bincount(sentence, w[word], len(owner)) + bias
        share, rest = np.ones(len(owner)), plain * softplus(bias)
        if 2 * step >= steps:
            # As in scoring: offending sentences count, or else the worst one of the document.
            worst = np.full(len(toxic), -np.inf)
            np.maximum.at(worst, owner, z)
            share, rest = ((z > 0) | (z == worst[owner])).astype(float), 0
        total = np.maximum(np.bincount(owner, share * softplus(z), len(toxic)) + rest, 1e-9)
        pull = np.where(toxic == 1, -1 / np.expm1(np.minimum(total, 500)), 1.0) / len(toxic)
        slope = share * pull[owner] * sigmoid(z)
        g = np.bincount(word, slope[sentence], width)
        scale += g * g
        rate = 0.5 / np.sqrt(scale)
        w -= rate * g
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
        if 2 * step < steps:
            bias = min(bias - np.clip(20 * (slope.sum() + pull @ plain * sigmoid(bias)), -0.2, 0.2), -3.0)
    return w, float(bias)


def telling_slots(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Slots of words that toxic documents hold far more often than chance would have it."""

    def distinct(texts: pa.Array) -> list:
        words = split_words(texts)
        slots = np.split(sentences(words)[0], np.cumsum(words.counts)[:-1]) if len(words.hashes) else [np.zeros(0, np.int64)] * len(texts)
        return [pa.array([np.unique(own) for own in slots], pa.list_(pa.int64()))]

    share = labels.agg(F.avg("toxic")).first()[0]
    held = map_texts(docs, distinct, "slots array<bigint>").join(F.broadcast(labels), "doc_id").select("toxic", F.explode("slots").alias("slot"))
    counts = held.groupBy("slot").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    return np.sort(counts.where(f"n >= 3 AND bad - n * {share} > 5 * sqrt(n * {share} + 1)").select("slot").toPandas()["slot"].to_numpy(np.int64))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` documents of ``labels`` (doc_id, toxic 0 or 1).

    Only the telling words of the sample reach the driver. Without labelled
    documents of both kinds every text scores near 0.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(F.broadcast(pick(known, sample)), "doc_id", "left_semi")
    chosen = docs.join(F.broadcast(known), "doc_id", "left_semi")
    weights = np.zeros(1 << WORD_BITS, np.float32)
    if known.select("toxic").distinct().count() < 2:
        return ToxicityModel(weights, -12.0)
    telling = telling_slots(chosen, known)

    def encoded(texts: pa.Array) -> list:
        words = split_words(texts)
        if not len(words.hashes):
            return [np.zeros(len(texts), np.int64), [b""] * len(texts)]
        slots, sentence, owner = sentences(words)
        word, side = np.nonzero(np.isin(slots, telling))
        pairs = np.unique(np.column_stack([sentence[word], np.searchsorted(telling, slots[word, side])]), axis=0)
        cuts = np.searchsorted(owner[pairs[:, 0]], np.arange(1, len(texts)))
        return [np.bincount(owner, minlength=len(texts)), [part.tobytes() for part in np.split(pairs, cuts)]]

    rows = map_texts(chosen, encoded, "sentences bigint, pairs binary").join(F.broadcast(known), "doc_id").toPandas()
    parts = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in rows["pairs"]]
    document = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    flat = np.column_stack([document, np.vstack([*parts, np.zeros((0, 2), np.int64)])])
    marked, sentence = np.unique(flat[:, :2], axis=0, return_inverse=True)
    owner = marked[:, 0]
    plain = rows["sentences"].to_numpy() - np.bincount(owner, minlength=len(rows))
    weights[telling], bias = fit_rows(flat[:, 2], sentence.ravel(), owner, plain, rows["toxic"].to_numpy(), len(telling))
    return ToxicityModel(weights, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences of every document.

    ``offending`` gives each such sentence's first and last character (from 0)
    and probability; a document that scores above 0.5 has one at least. NULL counts
    as an empty text, which scores 0.
    """
    return map_texts(docs, model.score, "score double, offending array<struct<first: bigint, last: bigint, p: double>>")
