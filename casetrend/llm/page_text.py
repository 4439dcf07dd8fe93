"""The main text of web pages, without menus, adverts, comments and the like.

A page is cut into blocks: runs of text with the same closest block element. A
linear-chain conditional random field tells the blocks of the main text from the
others. It sees the names of all elements around a block, the words in their
class, id and role, and how the block's text looks. It also learns how likely one
kind of block follows the other. It is trained on a few labelled pages and
decoded by Viterbi, many pages at a time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetrend.llm.batches import chunks
from casetrend.llm.page_examples import labelled_pages

#: Elements whose content is never shown as text of the page.
HIDDEN = "script|style|title|template|noscript|iframe|object|svg|math|textarea"
ATTRIBUTES = r"""(?:[^>=]|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?![\w-]){ATTRIBUTES}(?:>.*?(?:</\1(?![\w-])[^>]*+(?:>|\Z)|\Z)|\Z)|<(/?)([a-z][\w:-]*+)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?:\bclass|\bid|\brole)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that start a block of their own; all others stand within the text.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html label legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening element of the same group ends, if they are still open.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What the example pages mark their blocks with.
MARK = re.compile(r"\bdata-(main|other)\b")


@dataclass
class Block:
    text: str
    traits: set[str]
    main: bool


def _traits(text: str, linked: int) -> set[str]:
    """What a block's text looks like."""
    words, letters = text.count(" ") + 1, sum(map(str.isalpha, text[:1000]))
    return {
        f"words {min(words.bit_length(), 7)}",
        f"links {0 if not linked else 1 if 2 * linked < len(text) else 2}",
        f"ends {'as a sentence' if text[-1] in '.!?…。”\"' else 'openly'}",
        f"letters {2 * letters >= min(len(text), 1000)}",
    }


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order, white space within them turned into one space."""
    found, parts, linked, links = [], [], 0, 0
    # Each open block element with the traits of all elements around it, shared where an element adds none.
    open_, count = [("", frozenset(), False)], Counter()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, around, main = open_[-1]
            found.append(Block(text, around | _traits(text, linked) | {f"closest {open_[-1][0]}"}, main))
        parts.clear()
        linked = 0

    def leave(names: set[str]) -> None:
        while open_[-1][0] not in names:
            count[open_.pop()[0]] -= 1
        count[open_.pop()[0]] -= 1

    def text(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        linked += len(piece) if links else 0

    done = 0
    for m in MARKUP.finditer(page):
        text(page[done : m.start()])
        done = m.end()
        ending, name, attributes = m[2], (m[3] or "").lower(), m[4] or ""
        if name == "a":
            links = 0 if ending else 1
        elif name == "br":
            text(" ")
        elif name in BLOCKS:
            close()
            links = 0
            if ending:
                if count[name]:
                    leave({name})
                continue
            if name in ENDS and open_[-1][0] in ENDS[name]:
                leave(ENDS[name])
            if name == "hr":
                continue
            words = {w.lower() for value in NAMES.findall(attributes) for w in WORD.findall("".join(value))}
            own = {f"in {name}"} | {f"named {w}" for w in words}
            _, around, main = open_[-1]
            mark = MARK.search(attributes)
            open_.append((name, around if own <= around else around | own, mark[1] == "main" if mark else main))
            count[name] += 1
    text(page[done:])
    close()
    return found


@dataclass
class PageModel:
    """Weights of every trait for the two kinds of blocks, and of every change between them."""

    traits: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, page: list[Block]) -> np.ndarray:
        """One row per block with its score as other text and as main text."""
        known = [[self.traits[t] for t in block.traits if t in self.traits] for block in page]
        return np.array([self.emit[k].sum(axis=0) for k in known]).reshape(-1, 2)

    def decode(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely kinds of all blocks of each page, by Viterbi over pages of similar length at a time."""
        kinds = [np.zeros(len(p), bool) for p in pages]
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # Padding to the longest at most doubles the work.
            longest = len(pages[order[-1]])
            taken = [i for i in order if 2 * len(pages[i]) >= longest]
            order = order[: -len(taken)]
            padded = np.zeros((longest, len(taken), 2))
            for column, i in enumerate(taken):
                padded[-len(pages[i]) :, column] = pages[i]
            first = longest - np.array([len(pages[i]) for i in taken])
            best, came = padded[0], np.zeros((longest, len(taken), 2), np.int8)
            for t in range(1, longest):
                ways = best[:, :, None] + self.move
                came[t] = ways.argmax(axis=1)
                best = np.where((t > first)[:, None], ways.max(axis=1), 0) + padded[t]
            at = best.argmax(axis=1)
            for t in range(longest - 1, -1, -1):
                for column in np.flatnonzero((t >= first) & (at == 1)):
                    kinds[taken[column]][t - first[column]] = True
                at = came[t][np.arange(len(taken)), at]
        return kinds


def fit(pages: list[str], steps: int = 300, penalty: float = 0.05) -> PageModel:
    """Fit on labelled pages by gradient ascent on the likelihood of their labels.

    Elements with the attribute ``data-main`` hold main text, those with
    ``data-other`` something else; the closest mark counts, and text without one is
    no main text.
    """
    found = [page for page in map(blocks, pages) if page]
    names = {t: i for i, t in enumerate(sorted({t for page in found for b in page for t in b.traits}))}
    model = PageModel(names, np.zeros((len(names), 2)), np.zeros((2, 2)))
    have = []
    for page in found:
        x = np.zeros((len(page), len(names)))
        for i, block in enumerate(page):
            x[i, [names[t] for t in block.traits]] = 1
        have.append((x, np.array([b.main for b in page], dtype=int)))
    scale = [np.full_like(model.emit, 1e-6), np.full_like(model.move, 1e-6)]
    for _ in range(steps):
        emit, move = -penalty * model.emit, -penalty * model.move
        for x, y in have:
            score = x @ model.emit
            ahead, behind = score.copy(), np.zeros_like(score)
            for t in range(1, len(y)):
                ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + model.move, axis=0)
            for t in range(len(y) - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(model.move + score[t + 1] + behind[t + 1], axis=1)
            whole = np.logaddexp.reduce(ahead[-1])
            emit += x.T @ (np.eye(2)[y] - np.exp(ahead + behind - whole))
            np.add.at(move, (y[:-1], y[1:]), 1)
            move -= np.exp(ahead[:-1, :, None] + model.move + (score + behind)[1:, None, :] - whole).sum(axis=0)
        for weights, gradient, total in ((model.emit, emit, scale[0]), (model.move, move, scale[1])):
            total += gradient**2
            weights += 0.3 * gradient / np.sqrt(total)
    return model


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page: its blocks of that kind, in order, joined by one space."""
    found = [blocks(page) for page in pages]
    kinds = model.decode([model.scores(page) for page in found])
    return [" ".join(b.text for b, main in zip(page, own, strict=True) if main) for page, own in zip(found, kinds, strict=True)]


def extract(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """page_id, url, main text and its number of characters for every row of ``pages`` (page_id, url, html).

    The whole page is read. A NULL or empty page, or one without main text, gives
    an empty text. Repeated rows give repeated results, and other columns are not
    read. Without a ``model``, one is fitted on the example pages.
    """
    model = model or fit(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in chunks(pc.fill_null(batch.column(2), "")):
                texts = main_texts(part.to_pylist(), model)
                keys = [batch.column(i).slice(start, len(part)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.selectExpr("page_id", "string(url)", "string(html)").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
