"""Token counts under a unigram model, without writing the tokens.

A text is cut into pre-tokens: words with the space before them, and other
white space. Each pre-token's best split into vocabulary pieces comes from a
forward pass over its characters. All distinct pre-tokens form a trie. The forward
score of a prefix that several of them share is worked out once, and where a
pre-token ends, its count is stored.
"""

from __future__ import annotations

import math
import re
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from casetrend.llm.batches import map_texts

#: A word with the space before it, or one other character of white space.
PRETOKENS = re.compile(r" ?\S+|\s")
#: Counts kept at a time; those of longer pre-tokens than this are not kept.
KEPT, KEPT_CHARACTERS = 1_000_000, 64


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with their cost.

    The file lists merged pieces from the most to the least frequent, so by
    Zipf's law the negative logarithm of a piece's probability grows as the
    logarithm of its place. Single characters come after all merged pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): math.log(rank + 2) for rank, i in enumerate(usual)}


class TrieCounter:
    """Counts tokens of pre-tokens.

    New pre-tokens are taken in sorted order, which visits their trie depth first:
    a pre-token goes on from the forward scores of the prefix that it shares with
    the one before. So only the path from the root is kept, and each node's score is
    worked out once. The counts are kept for later texts.
    """

    def __init__(self, costs: dict[str, float]):
        self.costs = costs
        self.byte_cost = 2 * max(costs.values(), default=1.0)
        self.counts: dict[str, int] = {}
        # All pieces by their characters from last to first, so that the search for
        # pieces that end at a place stops where no piece has that ending.
        self.endings: dict = {}
        for piece, cost in costs.items():
            node = self.endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = cost

    def step(self, text: str, end: int, costs: list[float], tokens: list[int]) -> tuple[float, int]:
        """Cost and tokens of text[:end], from those of all shorter prefixes; of equally cheap splits, the shortest."""
        best, fewest, start, node = math.inf, 0, end, self.endings
        while start:
            start -= 1
            node = node.get(text[start])
            if node is None:
                break
            piece = node.get("")
            if piece is not None:
                cost, count = costs[start] + piece, tokens[start] + 1
                if cost < best or cost == best and count < fewest:
                    best, fewest = cost, count
        if text[end - 1] not in self.costs:  # a character without a piece takes one token a byte
            size = len(text[end - 1].encode())
            return min((best, fewest), (costs[end - 1] + size * self.byte_cost, tokens[end - 1] + size))
        return best, fewest

    def learn(self, pretokens: set[str]) -> None:
        """Count the tokens of the cheapest split of each pre-token."""
        before, costs, tokens = "", [0.0], [0]
        for pretoken in sorted(pretokens):
            text = pretoken.replace(" ", "▁")
            shared = len(commonprefix((before, text)))
            del costs[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                cost, count = self.step(text, end, costs, tokens)
                costs.append(cost)
                tokens.append(count)
            self.counts[pretoken] = tokens[-1]
            before = text

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an empty one has none."""
        if len(self.counts) > KEPT:
            self.counts = {}
        split = [PRETOKENS.findall(" " + text) if text else [] for text in texts]
        self.learn(set().union(*split).difference(self.counts))
        known = self.counts.__getitem__
        found = [sum(map(known, pretokens)) for pretokens in split]
        for pretoken in {p for pretokens in split for p in pretokens if len(p) > KEPT_CHARACTERS}:
            del self.counts[pretoken]
        return found


#: The trie that a Python worker used last, so that it serves the next task.
LAST: list[TrieCounter] = []


def counter(costs: dict[str, float]) -> TrieCounter:
    if not LAST or LAST[0].costs != costs:
        LAST[:] = [TrieCounter(costs)]
    return LAST[0]


def count_tokens(docs: DataFrame, costs: dict[str, float]) -> DataFrame:
    """doc_id and n_tokens of every whole document; NULL counts as an empty text, which has 0.

    ``costs`` is a vocabulary of fixed size and travels to the executors with
    the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast(costs)

    def run(texts: pa.Array) -> list:
        return [counter(shared.value).totals(texts.to_pylist())]

    return map_texts(docs, run, "n_tokens bigint")
