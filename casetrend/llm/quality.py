"""Quality scores by positive-unlabelled learning.

Trusted good documents are the only labels. The model minimises the
non-negative unbiased risk: what the good documents and the unlabelled ones
say together about bad text, held at zero or above so that a flexible model
cannot drive it negative. The share of good text among the unlabelled, which
that risk needs, is estimated from the same two samples.

A text is described by how often each pair of neighbouring character classes
occurs in it (capitals, digits, spaces, each kind of punctuation) and by how
often a word repeats the one before. Its language, source and id play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.llm.batches import map_texts, pick
from casetrend.llm.words import per_text, split_words, utf8

#: Documents per class that the model is fitted on, at most.
SAMPLE = 4000

CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"|", b"$%&*#", b"@_~^=+`", b"()[]{}", b"<>/\\", b"'\"-"]
CLASS = np.full(256, len(CLASSES), np.uint8)
CLASS[128:] = len(CLASSES) + 1
for number, members in enumerate(CLASSES):
    CLASS[list(members)] = number
WIDTH = len(CLASSES) + 2
FEATURES = WIDTH**2 + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row per text, zeros for an empty one.

    Each value is the root of a share: of each pair of character classes among
    all pairs and, last, of words that repeat the word before them.
    """
    data, offsets = utf8(texts)
    sizes = np.maximum(np.diff(offsets) - 1, 0)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kind = CLASS[data].astype(np.int64)
    inside = owner[1:] == owner[:-1]
    cells = (owner[:-1] * WIDTH**2 + kind[:-1] * WIDTH + kind[1:])[inside]
    counts = np.bincount(cells, minlength=len(texts) * WIDTH**2).reshape(len(texts), -1)
    words = split_words(texts)
    same = np.zeros(len(words.hashes))
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats = per_text(same, words.counts, np.add) / np.maximum(words.counts, 1)
    return np.sqrt(np.column_stack([counts / np.maximum(sizes, 1)[:, None], repeats])).astype(np.float32)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(x @ self.weights + self.bias)


def descend(gradient, width: int, steps: int, rate: float = 0.03) -> np.ndarray:
    """Adam on the weights and, as the last entry, the bias."""
    w, m, v = np.zeros((3, width + 1), np.float32)
    for step in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good rows among the mixed ones.

    A classifier learns to tell the two samples apart on every other row. On
    the rest, no score range can hold a larger part of the good rows than the
    mixed sample allows, so the tightest such range bounds the share.
    """
    a, b = good[::2], mixed[::2]
    x = np.hstack([np.vstack([a, b]), np.ones((len(a) + len(b), 1))]).astype(np.float32)
    y = np.r_[np.ones(len(a)), np.zeros(len(b))]
    share = np.where(y == 1, 0.5 / len(a), 0.5 / len(b)).astype(np.float32)
    w = descend(lambda w: x.T @ (share * (sigmoid(x @ w) - y)) + 1e-3 * w, x.shape[1] - 1, 300)
    tops = np.sort(good[1::2] @ w[:-1] + w[-1]), np.sort(mixed[1::2] @ w[:-1] + w[-1])
    if not len(tops[0]) or not len(tops[1]):
        return 0.5
    cuts = np.quantile(tops[0], np.linspace(0, 0.9, 91))
    reach = [1 - np.searchsorted(t, cuts) / len(t) for t in tops]
    slack = np.sqrt(np.log(40) / 2) * (len(tops[0]) ** -0.5 + len(tops[1]) ** -0.5)
    best = np.argmin((reach[1] + slack) / reach[0])
    return float(np.clip(reach[1][best] / reach[0][best], 0.05, 0.99))


def fit_rows(good: np.ndarray, mixed: np.ndarray, steps: int = 1200) -> QualityModel:
    """Fit on feature rows of trusted good texts and of unlabelled ones."""
    middle, spread = mixed.mean(axis=0), mixed.std(axis=0) + 0.02
    good, mixed = (good - middle) / spread, (mixed - middle) / spread
    prior = estimate_prior(good, mixed)
    p, u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (good, mixed))

    def gradient(w: np.ndarray) -> np.ndarray:
        fp, fu = sigmoid(p @ w), sigmoid(u @ w)
        bad_risk = fu.mean() - prior * fp.mean()
        of_bad = u.T @ (fu * (1 - fu)) / len(u) - prior * (p.T @ (fp * (1 - fp))) / len(p)
        if bad_risk < 0:  # overfitted: climb back instead
            return -of_bad
        return of_bad - prior * (p.T @ (fp * (1 - fp))) / len(p) + 1e-4 * w

    w = descend(gradient, good.shape[1], steps)
    return QualityModel(w[:-1] / spread, float(w[-1] - middle @ (w[:-1] / spread)), prior)


def collect_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Feature rows of the documents with these ids, which are a bounded sample."""
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    made = map_texts(chosen, lambda t: [[row.tobytes() for row in features(t)]], "x binary").select("x").toArrow()
    rows = np.frombuffer(b"".join(made["x"].to_pylist()), np.float32)
    return rows.reshape(-1, FEATURES)


def fit(docs: DataFrame, good: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` documents named by ``good`` and as many of all ``docs``.

    Without any good document, or without documents, every text scores 0.5.
    """
    positive, mixed = collect_features(docs, pick(good, sample)), collect_features(docs, pick(docs, sample))
    if len(positive) < 2 or len(mixed) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 0.5)
    return fit_rows(positive, mixed)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document; NULL counts as an empty text."""
    return map_texts(docs, lambda t: [model.score(features(t)).astype(np.float64)], "score double")
