"""Byte-pair encoding and decoding with a published vocabulary.

Reads the tokenizer files of the ``tokenizers`` library that use byte-level
pairs with an end-of-word mark, and gives the same ids as that library. A word
starts as a doubly linked list of byte symbols. A priority queue holds the
ranks of the pairs that can merge; entries whose pair has changed meanwhile
are skipped. Decoding concatenates vocabulary strings. Only letters that Unicode
added in its latest versions may be split from their neighbours differently.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from casetrend.llm.batches import map_texts

#: Words of up to this many characters are remembered, this many at a time.
KEPT_CHARACTERS, KEPT_WORDS = 48, 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.strings = {number: text for text, number in vocabulary.items()}
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocabulary[s] for s in byte_symbols()]
        self.last = [vocabulary[s + end] for s in byte_symbols()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {number: text for text, number in self.special.items()}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> array:
        """Ids of one word."""
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        size, merges = len(ids), self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(*found, i) for i in range(size - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            rank, merged, i = heappop(queue)
            j = after[i]
            if j >= size or ids[i] < 0 or merges.get((ids[i], ids[j]), (-1,))[0] != rank:
                continue  # stale: a neighbour has merged since
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heappush(queue, (*found, i))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heappush(queue, (*found, h))
        return array("I", [x for x in ids if x >= 0])

    def decode(self, ids: array) -> str:
        """The text of ids: their vocabulary strings, a space between each two."""
        return " ".join([self.strings[i] for i in ids])

    def code(self, word: str) -> tuple[bytes, str]:
        """Ids of a word, as little-endian 32-bit integers, and what they decode to."""
        found = self.known.get(word)
        if found is None:
            ids = self.merge(word)
            found = ids.tobytes(), self.decode(ids)
            if len(word) <= KEPT_CHARACTERS:
                if len(self.known) >= KEPT_WORDS:
                    self.known.clear()
                self.known[word] = found
        return found

    def parts(self, text: str) -> list[tuple[bytes, str]]:
        # A capital sigma is lower-cased alike at any place in a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known, words = self.known, self.words.findall(text)
        return [known.get(word) or self.code(word) for word in words]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text, as little-endian 32-bit integers, and what they decode to."""
        made, start = [], 0
        if "<" in text:
            for mark in self.marks.finditer(text):
                made += self.parts(text[start : mark.start()])
                made.append((array("I", [self.special[mark[0]]]).tobytes(), mark[0]))
                start = mark.end()
        made += self.parts(text[start:] if start else text)
        return b"".join([a for a, _ in made]), " ".join([b for _, b in made])


#: The codec that a Python worker used last, so that its known words serve the next task.
LAST: dict[str, BytePairCodec] = {}


def codec(specification: str) -> BytePairCodec:
    if specification not in LAST:
        LAST.clear()
        LAST[specification] = BytePairCodec(specification)
    return LAST[specification]


def encode(docs: DataFrame, specification: str) -> DataFrame:
    """doc_id, ids and decoded text of every whole document; NULL counts as an empty text.

    ``ids`` is binary: one little-endian unsigned 32-bit integer per token, as
    training shards store them. ``specification`` is a tokenizer file's text,
    which travels to the executors with the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast(specification)

    def run(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        own = codec(shared.value)
        made = [own.encode(text) for text in texts.to_pylist()]
        return pa.array([a for a, _ in made], pa.binary()), pa.array([b for _, b in made], pa.string())

    return map_texts(docs, run, "ids binary, decoded string")
