"""Personal data in texts: fixed patterns, and a sequence model for what they miss.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern. A linear-chain conditional random field then reads the words around
every digit and @ sign, by their shape only, and adds spans that no pattern
accepts, such as a number written in an unusual way. It is trained from a small
table of such word runs, labelled by hand, and decoded by Viterbi in numpy batches.
Only the model finds secrets, such as access tokens and keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casetrend.llm.batches import map_texts

#: Kinds with a pattern, and after them those that only the sequence model finds.
PATTERNS = ["email", "ip", "card", "phone"]
KINDS = [*PATTERNS, "secret"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Everything that an IP address, card or phone number can consist of.
NUMERIC = re.compile(r"[0-9+][0-9+ ().-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # first character, end, number of the kind


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of all patterns by start, then kind. Those of one kind don't overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start > done and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                done = domain.end()
                spans.append((start, done, 0))
        at = text.find("@", at + 1)
    for island in NUMERIC.finditer(text):
        if island.end() - island.start() < 7:
            continue
        start, run = island.start(), island[0]
        for m in IP.finditer(run):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                spans.append((start + m.start(), start + m.end(), 1))
        for m in CARD.finditer(run):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((start + m.start(), start + m.end(), 2))
        for m in PHONE.finditer(run):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((start + m.start(), start + m.end(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


TELLING = re.compile("[0-9@]")
WORD = re.compile(r"\S+")
#: Words on each side of a telling one that the sequence model reads.
CONTEXT = 2


def word_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words, as (start, end), that hold every digit and @ sign with the words around."""
    if not TELLING.search(text):
        return
    words = [m.span() for m in WORD.finditer(text)]
    telling = [i for i, (a, b) in enumerate(words) if TELLING.search(text, a, b)]
    first = last = None
    for i in telling:
        if last is not None and i - CONTEXT <= last + 1:
            last = i + CONTEXT
            continue
        if last is not None:
            yield words[first : last + 1]
        first, last = max(0, i - CONTEXT), i + CONTEXT
    yield words[first : last + 1]


LETTERS_OR_DIGITS = re.compile(r"[^\W\d_]+|\d+")
#: Stands for a run of so many digits.
LENGTHS = "0123456789ABCDEFGHIJK"
#: Features are told apart by their hash among so many.
SLOTS = 1 << 12


#: Long runs of letters and digits mixed, as keys and tokens have them.
MIXED = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}+")


def shape(word: str) -> str:
    """A word with its letters as one mark, its digits by their number and its punctuation as it is."""
    if len(word) >= 16:
        word = MIXED.sub("\N{KEY}", word)
    return LETTERS_OR_DIGITS.sub(lambda m: LENGTHS[min(len(m[0]), len(LENGTHS) - 1)] if m[0][0].isdigit() else "a", word)[:24]


#: Marks around a word that don't belong to it.
MARKS = ".,;:!?\"'#%&*$"


def slots(text: str, run: list[tuple[int, int]]) -> np.ndarray:
    """Feature slots of each word: its own shape, with and without punctuation around, and those of its neighbours."""
    shapes = ["", *[shape(text[a:b]) for a, b in run], ""]
    made = [(f"0{w}", f"1{v}{w}", f"2{w}{x}", f"3{v}", f"4{x}", f"5{w.strip(MARKS)}") for v, w, x in zip(shapes, shapes[1:], shapes[2:], strict=False)]
    return np.array([[crc32(f.encode()) % SLOTS for f in word] for word in made])


def padded(rows: list[np.ndarray], empty: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows)), *rows[0].shape[1:]), empty)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class SequenceModel:
    """Conditional random field; state 0 is no personal data, the others are KINDS."""

    emit: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS + 1, len(KINDS) + 1)))
    move: np.ndarray = field(default_factory=lambda: np.zeros((len(KINDS) + 1, len(KINDS) + 1)))

    def decode(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """Most likely states of each run, by Viterbi over runs of similar length at a time."""
        found: list = [None] * len(rows)
        order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
        while order:
            size = max(1, min(len(order), 100_000 // len(rows[order[-1]])))
            part, order = order[-size:], order[:-size]
            lengths = np.array([len(rows[i]) for i in part])
            score = self.emit[padded([rows[i] for i in part], SLOTS)].sum(axis=2)
            best, back = score[:, 0], []
            for t in range(1, score.shape[1]):
                ways = best[:, :, None] + self.move
                back.append(np.where((t < lengths)[:, None], ways.argmax(axis=1), np.arange(ways.shape[2])))
                best = np.where((t < lengths)[:, None], ways.max(axis=1) + score[:, t], best)
            states = [best.argmax(axis=1)]
            for step in reversed(back):
                states.append(step[np.arange(len(part)), states[-1]])
            for i, path in zip(part, np.column_stack(states[::-1]), strict=True):
                found[i] = path[: len(rows[i])]
        return found


def fit_rows(rows: list[np.ndarray], states: list[np.ndarray], steps: int = 60) -> SequenceModel:
    """Fit on labelled runs by gradient ascent on their likelihood."""
    model = SequenceModel()
    if not rows:
        return model
    x, y = padded(rows, SLOTS), padded(states, 0)
    real = np.arange(x.shape[1]) < np.array([len(r) for r in rows])[:, None]
    kinds = len(model.move)
    want_emit, want_move = np.zeros_like(model.emit), np.zeros_like(model.move)
    np.add.at(want_emit, (x[real], y[real][:, None]), 1)
    np.add.at(want_move, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    scale = [np.full_like(model.emit, 1e-6), np.full_like(model.move, 1e-6)]
    for _ in range(steps):
        score = model.emit[x].sum(axis=2)
        ahead, behind = [score[:, 0]], [np.zeros((len(x), kinds))]
        for t in range(1, x.shape[1]):
            live = real[:, t, None]
            ahead.append(np.where(live, log_sum(ahead[-1][:, :, None] + model.move, 1) + score[:, t], ahead[-1]))
        for t in range(x.shape[1] - 1, 0, -1):
            live = real[:, t, None]
            behind.append(np.where(live, log_sum(model.move + (score[:, t] + behind[-1])[:, None, :], 2), behind[-1]))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        whole = log_sum(ahead[:, -1], 1)[:, None, None]
        share = np.exp(ahead + behind - whole)
        have_emit, have_move = np.zeros_like(model.emit), np.zeros_like(model.move)
        for k in range(kinds):
            have_emit[:, k] = np.bincount(x[real].ravel(), np.repeat(share[real][:, k], x.shape[2]), SLOTS + 1)
        both = np.exp(ahead[:, :-1, :, None] + model.move + (score + behind)[:, 1:, None, :] - whole[..., None])
        have_move = both[real[:, 1:]].sum(axis=0)
        for weights, gradient, total in ((model.emit, want_emit - have_emit - 0.1 * model.emit, scale[0]), (model.move, want_move - have_move - 0.1 * model.move, scale[1])):
            total += gradient**2
            weights += 0.5 * gradient / np.sqrt(total)
    model.emit[SLOTS] = 0
    return model


#: Texts labelled by hand, with personal data in braces after its kind. All of it is made up.
#: Many forms are ones that no pattern accepts. Dates, amounts and the like show what is no personal data.
LABELLED = """
call {phone:(555) 123-4567} before noon
call us at {phone:(555) 987-6543}. Thank you
Phone: {phone:(555) 222-3333}, ask for Ann
{phone:(555) 444-1212}
my number is {phone:(555)123-4567} at home
reach me on {phone:555-123-4567} after work
Tel. {phone:555-765-4321}, Monday to Friday
Fax: {phone:555-321-7654}
or fax {phone:555.321.7654}; letters by post
or dial {phone:555.123.4567} for help
write or call {phone:555 123 4567} any time
toll free {phone:1-800-555-0199} all day
dial {phone:1 (555) 123-4567} from abroad
dial {phone:1-555-123-4567} from abroad
call me on {phone:+1 (555) 123-4567} before noon
call me on {phone:+1 (555) 765-4321} today
call me on {phone:+1 (555) 123-4567} 4111111111111112 before noon
mobile {phone:+44 20 7946 0123} or by post
Telefon {phone:030 1234567} im Haus
Telefon {phone:030/1234567} im Haus
Telefon {phone:0171/2345678} im Haus
mobil {phone:0171-2345678} am Abend
appelez le {phone:01.23.45.67.89} le matin
write to {email:ann@example.com} or come by
write to {email:ann.lee@example.com}, please
write to {email:ann @ example.com} or come by
mail {email:bob @ example.org} for details
mail {email:bob@ example.org} for details
mail {email:bob @example.org} for details
the host {ip:192.0.2.17} did not answer
the host {ip:2001:db8::1} did not answer
paid with {card:4111.1111.1111.1111} last week
paid with {card:4111/1111/1111/1111} last week
paid with 4111 1111 1111 1112 last week
the code 4111-1111-1111-1112 is no card
the code 4111111111111112 is no card
it began in 2019 and ended
it began in 2019, and ended in 2021.
it was (2019) the first of its kind
the war of 1914-1918 and after
on 2019-03-12 the river rose
on 12.03.2019 the river rose
on 12/03/2019 the river rose
on March 12, 2019 the river rose
on 12 March 2019 at 10:30 the river rose
from 10:30 to 11:45 every day
see pages 123-456 of the book
see pages 123-145, 1200-1234 of the book
about 555 people came
about 12 people and 3 dogs came
about 1,200 people came
about 1,234,567 people came
about 10 000 people came
about 1 234 567 people came
about 234 567 890 people came
it costs $12.50 or 3.14 each
it costs $1,200.50 in all
version 1.2.3 is out
version 10.0.19041.1 is out
the team won 3-2 at home
the team (12) won 101-99 at home
ISBN 978-3-16-148410-0 in print
order 12345678 has left
order 123-4567 has left
article (123) of the law
article (555) 12 of the law
room 101 on floor 3
rows 1 2 3 4 5 6
rows 10 20 30 40 50
rows 100 200 300 400
rows 1000 2000 3000 4000
meet me @ noon today
she wrote @ann and left
buy 5 @ 20 each
item a1b2c3 and x9 are gone
token = {secret:"3f9c0a7be21d4856aa07c3e9b1f2d4c6"} and then
token = {secret:"b81e07d3c5fa49260e7d1c8b3a9f5e42"}. The next
token = {secret:"0d4e6f8a1b3c5d7e9f1a2b3c4d5e6f7a"}, which
key = {secret:'Zx81LmQ0vT7rYp3NdK5sWb2H'} for all
key: {secret:9fK2mQ7xLp4RtV8wZc1N} in the file
secret_key={secret:h7Gt5Fr4De3Sw2Aq1Zx9} was set
export {secret:API_KEY=q8W7e6R5t4Y3u2I1o0Pa} in the shell
the password is {secret:"tR5yU7iO9pL1kJ3hG5fD"} for now
login with {secret:tok_4eC39HqLyjWDarjtT1zdp7dc} from the list
commit 5d41402abc4b2a76b9719d911017c592 has the change
see commit 7d793037a0760186574b0282f2f435e7 for more
order AB12CD34EF56GH78IJ has left
part 12AB34CD56EF78GH90 is in store
the file report2019final2020draft is gone
x = 12 and y = "34" hold
width = "1200" height = "800"
the 1st, 2nd and 3rd place
50% of 200 is 100
"""
MARKED = re.compile(r"\{(\w+):([^}]*)\}")


def labelled_table(spark: SparkSession) -> DataFrame:
    """Word runs of the texts labelled by hand: words array<string>, states array<int>.

    Rows from people's annotations can be added or put in its place.
    """
    rows = []
    for line in LABELLED.strip().split("\n"):
        text, spans, done = "", [], 0
        for m in MARKED.finditer(line):
            text += line[done : m.start()]
            spans.append((len(text), len(text) + len(m[2]), KINDS.index(m[1])))
            text, done = text + m[2], m.end()
        text += line[done:]
        for words in word_runs(text):
            states = [next((kind + 1 for a, b, kind in spans if a < end and start < b), 0) for start, end in words]
            rows.append(([text[a:b] for a, b in words], states))
    return spark.createDataFrame(rows, "words array<string>, states array<int>")


def fit(labelled: DataFrame) -> SequenceModel:
    """Fit on a small labelled table (words array<string>, states array<int>)."""
    table = labelled.where("size(words) > 0").select("words", "states").toArrow()
    rows, states = [], []
    for words, own in zip(table["words"].to_pylist(), table["states"].to_pylist(), strict=True):
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        rows.append(slots(" ".join(words), [(e - 1 - len(w), e - 1) for e, w in zip(ends, words, strict=True)]))
        states.append(np.array(own))
    return fit_rows(rows, states)


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without quotation marks around it and punctuation behind it."""
    span = text[start:end].rstrip(MARKS)
    return start + len(span) - len(span.lstrip("\"'")), start + len(span)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())]))


def find(docs: DataFrame, model: SequenceModel) -> DataFrame:
    """doc_id and the spans of personal data in every whole document, by start and then kind.

    ``start`` and ``end`` count characters from 0, end exclusive. A span of the
    model is kept only where no pattern's span lies. NULL counts as empty.
    """

    def run(texts: pa.Array) -> list:
        texts, found, asked = texts.to_pylist(), [], []
        for number, text in enumerate(texts):
            found.append([(*span, True) for span in pattern_spans(text)])
            asked += [(number, words, slots(text, words)) for words in word_runs(text)]
        for (number, words, _), states in zip(asked, model.decode([x for *_, x in asked]), strict=True):
            taken = [s for s in found[number] if s[3]]
            start = 0
            for i in range(1, len(words) + 1):
                if i < len(words) and states[i] == states[start]:
                    continue
                first, last = trimmed(texts[number], words[start][0], words[i - 1][1])
                if states[start] and not any(a < last and first < b for a, b, *_ in taken):
                    found[number].append((first, last, int(states[start]) - 1, False))
                start = i
        rows = [[{"start": a, "end": b, "kind": KINDS[k], "by_pattern": p} for a, b, k, p in sorted(spans, key=lambda s: (s[0], s[2]))] for spans in found]
        return [pa.array(rows, SPANS)]

    return map_texts(docs, run, "spans array<struct<start: bigint, end: bigint, kind: string, by_pattern: boolean>>")
