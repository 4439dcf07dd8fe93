"""License notices in texts, by template.

A template is the wording of a notice with optional regions in brackets and
replaceable ones, ``<n>``, that take up to n words. It is compiled to an
automaton over words. A notice is accepted where all mandatory wording stands
exactly; case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetrend.llm.batches import map_texts
from casetrend.llm.words import WORD_BYTE, first_bytes, utf8

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of each notice.
TEMPLATES = [
    ("mit", "[released] [licensed] [distributed] under the [terms of the] mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction "
        "[including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
        "and to permit persons to whom the software is furnished to do so subject to the following conditions]",
    ),
    ("apache", "licensed under the apache license version 2 0 [the license]"),
    ("gpl", "[this <2> is] licensed under the [terms of the] gnu [lesser] [affero] general public license [version <2>]"),
    ("gpl", "under the terms of the gnu [lesser] [affero] general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "subject to the [terms of the] mozilla public license [v] [version] <2>"),
    ("epl", "under the [terms of the] eclipse public license [v] [version] <2>"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived all copyright and related or neighboring rights to"),
    ("cc-by-nc", "licensed under [a] [the] cc by nc [sa] [nd] <2>"),
    ("cc-by", "licensed under [a] [the] cc by [sa] [nd] 4 0"),
    ("cc-by-nc", "licensed under [a] [the] creative commons attribution noncommercial [sharealike] [noderivatives] [noderivs] <2> [international] [unported] [generic] license"),
    ("cc-by-nc", "licensed under [a] [the] creative commons attribution non commercial [share alike] [no derivatives] [no derivs] <2> [international] [unported] [generic] license"),
    ("cc-by", "licensed under [a] [the] creative commons attribution [sharealike] [share alike] [noderivatives] [no derivatives] <2> [international] [unported] [generic] license"),
    ("all-rights-reserved", "[copyright <8>] all rights reserved"),
]
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
ANY = b""


class Template:
    """Automaton of one notice: state i reads ``words[i]``, and may first jump to any of ``jumps[i]``."""

    def __init__(self, label: str, wording: str):
        self.label, self.words, self.jumps, opened = label, [], defaultdict(set), []
        for token in re.findall(r"[\[\]]|<\d+>|\w+", wording):
            if token == "[":
                opened.append(len(self.words))
            elif token == "]":
                self.jumps[opened.pop()].add(len(self.words))
            elif token[0] == "<":
                for _ in range(int(token[1:-1])):
                    self.jumps[len(self.words)].add(len(self.words) + 1)
                    self.words.append(ANY)
            else:
                self.words.append(token.encode())
        self.starts = {self.words[s] for s in self.reach({0}) if s < len(self.words)}

    def anchor(self) -> bytes:
        """The longest two words in a row that every notice of this template holds."""
        always = [not any(a <= i < b for a, ends in self.jumps.items() for b in ends) for i in range(len(self.words))]
        pairs = [b" ".join(self.words[i : i + 2]) for i in range(len(self.words) - 1) if always[i] and always[i + 1]]
        return max(pairs, key=len)

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that they may jump to."""
        todo, seen = list(states), set(states)
        while todo:
            for state in self.jumps.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest notice that starts at this word ends, if there is one."""
        states, end = self.reach({0}), None
        for i in range(start, len(words)):
            states = self.reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (ANY, words[i])})
            if len(self.words) in states:
                end = i + 1
            if not states:
                break
        return end


COMPILED = [Template(*row) for row in TEMPLATES]
#: Only texts that hold one of these two words in a row can hold a notice or a phrase.
ANCHORS = sorted({template.anchor() for template in (*COMPILED, *(Template(label, phrase) for phrase, label in PHRASES.items()))})
STARTS = b"".join(sorted({anchor[:1] for anchor in ANCHORS}))
TELLING = re.compile(
    rb"(?<![0-9a-z\x80-\xff])(?=[%b])(?:%b)" % (STARTS, b"|".join(anchor.replace(b" ", rb"[\W_]+") for anchor in ANCHORS)), re.IGNORECASE
)
PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def phrases(words: list[bytes]) -> list[dict]:
    """Places where the words of a phrase stand one after the other."""
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.encode().split()
        for i in range(len(words) - len(parts) + 1):
            if words[i] == parts[0] and words[i : i + len(parts)] == parts:
                found.append({"label": label, "start": i, "end": i + len(parts)})
    return found


def notices(words: list[bytes]) -> list[dict]:
    """Accepted notices; those of one template don't overlap."""
    found = []
    for template in COMPILED:
        done = 0
        for i, word in enumerate(words):
            if i >= done and word in template.starts and (end := template.match(words, i)):
                found.append({"label": template.label, "start": i, "end": end})
                done = end
    return found


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, phrases and notices of every whole document.

    Both lists give label, first word and end (exclusive), words counted from
    0. NULL counts as an empty text.
    """
    letters = WORD_BYTE.copy()
    letters[list(range(ord("A"), ord("Z") + 1))] = True

    def run(texts: pa.Array) -> list:
        data, offsets = utf8(texts)
        counts = np.diff(np.append(0, np.cumsum(first_bytes(letters[data], offsets)))[offsets]) if len(data) else np.zeros(len(texts), np.int64)
        named, granted, whole = [], [], data.tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            words = WORD.findall(whole[start:end].lower()) if TELLING.search(whole, start, end) else []
            named.append(phrases(words))
            granted.append(notices(words))
        return [counts, pa.array(named, PLACES), pa.array(granted, PLACES)]

    places = "array<struct<label: string, start: bigint, end: bigint>>"
    return map_texts(docs, run, f"n_words bigint, phrases {places}, notices {places}")
