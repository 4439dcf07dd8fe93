"""Each corpus operator against a plain version of itself, on small rows that include odd ones."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casetrend.llm import bpe, decontamination, licenses, line_dedup, near_duplicates, pii, quality, token_counts, toxicity, vector_search

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["the", "of", "river", "stone", "bridge", "over", "quiet", "water", "runs", "under", "old", "mill", "Zürich", "naïve", "42", "well-known"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(words))


def documents(spark, texts):
    """Documents with ids from 0, and columns whose names operators use themselves."""
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("x")).withColumn("id", F.lit(None).cast("int")).withColumn("spans", F.lit(1))


ODD = [None, "", " \n\n ", "a", "word " * 30_000, "é" * 5000, "\x00 x"]


@pytest.fixture(scope="module")
def codec_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_text_operator_takes_odd_and_no_documents(spark, codec_file):
    model = quality.QualityModel(np.zeros(quality.FEATURES), 0.0, 0.5)
    toxic = toxicity.ToxicityModel(np.zeros(1 << toxicity.WORD_BITS), -12.0)
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (4, prose(1, 20))], "item_id int, text string")
    operators = [
        lambda d: quality.score(d, model),
        lambda d: toxicity.score(d, toxic),
        lambda d: token_counts.count_tokens(d, {"a": 1.0, "▁": 2.0}),
        lambda d: bpe.encode(d, codec_file.read_text()),
        lambda d: pii.find(d, pii.fit(pii.labelled_table(spark))),
        licenses.scan,
        near_duplicates.classes,
        line_dedup.remove_repeated,
    ]
    docs = documents(spark, ODD)
    for operator in operators:
        assert {r["doc_id"] for r in operator(docs).collect()} == set(range(len(ODD)))
        assert operator(docs.limit(0)).count() == 0
    assert decontamination.find(docs, benchmark).count() == 0
    assert decontamination.find(docs, benchmark.limit(0)).count() == 0


def test_best_vectors_equal_brute_force_with_ties(spark):
    pick = np.random.default_rng(3)
    rows = [(i, pick.integers(-3, 4, 5).tolist()) for i in range(700)]
    rows += [(i, rows[7][1]) for i in range(700, 760)] + [(800, [1, 2]), (801, [3, 4])]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    got = {tuple(r) for r in vector_search.search(table.where("id % 50 = 0"), table, 5).collect()}
    want = set()
    for i, own in rows:
        if i % 50 == 0:
            others = sorted((-int(np.dot(own, v)), j) for j, v in rows if j != i and len(v) == len(own))[:5]
            want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)}
    assert got == want


def test_vectors_that_hold_no_number_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in vector_search.quantize(table).collect()] == [(0, [128, -1])]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abc é", max_size=12))
def test_token_count_is_that_of_the_cheapest_split(text):
    costs = {"a": 3.0, "b": 3.0, "ab": 4.0, "abc": 9.0, "c": 3.5, "▁": 2.0, "▁a": 2.5, "bc": 4.0}
    counter = token_counts.TrieCounter(costs)

    def cheapest(rest):
        if not rest:
            return 0.0, 0
        size = len(rest[0].encode())
        ways = [(size * counter.byte_cost, size, 1)] + [(costs[rest[:n]], 1, n) for n in range(1, 4) if rest[:n] in costs and len(rest) >= n]
        return min((cost + more[0], count + more[1]) for cost, count, n in ways for more in [cheapest(rest[n:])])

    parts = token_counts.PRETOKENS.findall(" " + text) if text else []
    want = sum(cheapest(p.replace(" ", "▁"))[1] for p in parts)
    assert counter.totals([text, text, ""]) == [want, want, 0] and counter.totals([text]) == [want]


def test_every_usual_piece_has_a_cost_by_its_rank():
    costs = token_counts.read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert costs["▁the"] < costs["▁river"] and "<s>" not in costs and "<0x41>" not in costs
    assert token_counts.TrieCounter(costs).totals(["the of the"]) == [3]


def test_ids_and_decoded_text_equal_the_library(codec_file):
    own, library = bpe.BytePairCodec(codec_file.read_text()), Tokenizer.from_file(str(codec_file))
    pick = random.Random(5)
    pieces = [*WORDS, "'s", "'LL", "<|endoftext|>", "<|startoftext|", "ΑΣ", "İ", "é", "½", "👩‍👧", "\x85", "\n", "!!!", " ", "x" * 300]
    for text in ["", *["".join(pick.choices(pieces, k=9)) for _ in range(500)]]:
        ids = library.encode(text, add_special_tokens=False).ids
        got = own.encode(text)
        assert np.frombuffer(got[0], "<u4").tolist() == ids
        assert got[1] == library.decode(ids, skip_special_tokens=False)


def test_quality_and_toxicity_hold_on_documents_kept_from_training(spark, data_dir):
    docs, labels = (spark.read.parquet(str(data_dir / "sf0.1" / f"{n}.parquet")) for n in ("documents", "labels"))
    train = labels.where("doc_id % 3 != 0")
    kept = labels.where("doc_id % 3 = 0")
    model = quality.fit(docs, train.where("quality = 1"))
    good = quality.score(docs, model).join(kept, "doc_id").groupBy("quality").agg(F.avg((F.col("score") >= 0.5).cast("double"))).collect()
    assert dict(good)[1] > 0.98 and dict(good)[0] < 0.25
    found = toxicity.score(docs, toxicity.fit(docs, train)).join(kept, "doc_id").groupBy("toxic").agg(F.avg((F.col("score") >= 0.7).cast("double"))).collect()
    assert dict(found)[1] > 0.8 and dict(found)[0] < 0.01


def nearly_equal(a: str, b: str) -> bool:
    """Whether one edit for every ten characters of the shorter text, and ten at most, turn one into the other."""
    most = min(len(a) // 10, len(b) // 10, 10)
    if abs(len(a) - len(b)) > most:
        return False
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        before, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != d)))
    return row[-1] <= most


def test_long_clean_texts_are_not_toxic(spark):
    # Made-up stand-in for an offensive word.
    texts = [prose(i, 40) + (". you grublok" if i % 3 == 0 else ".") for i in range(300)]
    docs = documents(spark, texts)
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic"))
    asked = documents(spark, [". ".join([prose(i, 6) for i in range(50)] * 400), "The mill is old. you grublok. The water runs."])
    clean, toxic = toxicity.score(asked, model).orderBy("doc_id").collect()
    assert clean.score < 0.1 and clean.offending == []
    assert toxic.score >= 0.7 and len(toxic.offending) == 1


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(2)
    base = [prose(i, words) for i, words in enumerate([5, 6, 8, 12, 16, 30])]
    texts = []
    for _ in range(60):
        lines = []
        for line in pick.choices(base, k=3):
            for _ in range(pick.randrange(14)):
                at = pick.randrange(len(line))
                line = line[:at] + pick.choice(["", "q", line[at] + "z"]) + line[at + 1 :]
            lines.append(line)
        texts.append("\n".join([*lines, "short", lines[0]]))
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(documents(spark, texts)).collect()}
    before: list[str] = []
    for i, text in enumerate(texts):
        left = []
        for line in text.split("\n"):
            if line not in before and not any(min(len(line), len(b)) >= line_dedup.SHORTEST and nearly_equal(line, b) for b in before):
                left.append(line)
            before.append(line)
        assert got[i] == "\n".join(left)


def test_only_places_that_may_hold_a_segment_are_sent_on(spark):
    texts = [(i, prose(i, 14)) for i in range(300)]
    lines = spark.createDataFrame(texts, "id bigint, line string").select("id", F.length("line").alias("n"), F.encode("line", "UTF-32").alias("code"))
    places, segments = line_dedup.asked(lines, "true"), line_dedup.indexed(lines, "true").select("bucket")
    sent = line_dedup.among(places, segments, 3300)
    assert places.join(segments, "bucket", "left_semi").select(sent.columns).exceptAll(sent).isEmpty()
    assert sent.count() * 20 < places.count()


def test_a_line_with_another_date_or_word_is_a_repeat(spark):
    texts = ["Posted on 12 March 2019 by the editors of the river news page", "Posted on 27 April 2019 by the editors of the river news page", "Posted on 12 March 2019 by the friends of the old stone mill"]
    assert [r["text"] for r in line_dedup.remove_repeated(documents(spark, texts)).orderBy("doc_id").collect()] == [texts[0], "", texts[2]]


def test_short_lines_go_where_they_repeat_exactly_and_blank_ones_stay(spark):
    texts = ["Read more\n\nHome", "Read more\n\n \nRead mode\nHome\nabout"]
    assert [r["text"] for r in line_dedup.remove_repeated(documents(spark, texts)).orderBy("doc_id").collect()] == [texts[0], "\n \nRead mode\nabout"]


def test_lines_of_texts_with_one_id_stay_apart(spark):
    rows = [(5, "A one\nB two", 1, 2), (5, "X three\nA one", 3, 4), (5, "X three\nA one", 3, 4), (None, "A one", 5, 6), (6, "A one\nnew", 7, 8)]
    got = line_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string, gone int, mark int"))
    assert got.columns == ["doc_id", "text", "gone", "mark"]
    texts = {r.gone: r.text for r in got.collect()}
    # One of the two texts keeps the line that both hold.
    assert {texts[1], texts[3]} in ({"A one\nB two", "X three"}, {"B two", "X three\nA one"}) and texts[5] == "A one" and texts[7] == "new"
    assert got.count() == 5


def test_banded_distance_is_right_up_to_its_limit(spark):
    pick = random.Random(4)
    rows = []
    for _ in range(400):
        a = "".join(pick.choices("abé", k=pick.randrange(1, 14)))
        b = list(a)
        for _ in range(pick.randrange(5)):
            b[pick.randrange(len(b) + 1) :][:1] = []
            at = pick.randrange(len(b) + 1)
            b[at : at + pick.randrange(2)] = pick.choices("abé", k=pick.randrange(2))
        rows.append(tuple(sorted([a, "".join(b) or "a"], key=len, reverse=True)))
    for most in (1, 2, 3, 10):
        near = spark.createDataFrame(rows, "a string, b string").where(F.length("a") - F.length("b") <= most)
        both = near.select(line_dedup.edit_distance("a", "b", most).alias("own"), F.levenshtein("a", "b").alias("plain"))
        assert both.where(f"(own <= {most} OR plain <= {most}) AND own != plain").count() == 0


PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b@", "@", ".", "1", "42", "255", "+", "(", ")", " ", "-", "_", "4111111111111111", "1.2.3.4", "x.y", "é"]), max_size=24))
def test_pattern_spans_equal_the_plain_expressions(parts):
    text, want = "".join(parts), []  # made up for the test, like all numbers and addresses here
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False, "card": 14 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                want.append((m.start(), m.end(), number))
    assert pii.pattern_spans(text) == sorted(want, key=lambda s: (s[0], s[2]))


def test_the_sequence_model_adds_spans_and_keeps_those_of_patterns(spark):
    # Made-up numbers. The last phone number runs into other digits, which no pattern accepts.
    texts = [f"call me on +1 ({200 + i}) 555-{1000 + i} before noon" for i in range(60)] + ["call me on +1 (269) 555-3296 4524132264652876 before noon"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["spans"] for r in pii.find(docs, pii.fit(pii.labelled_table(spark))).collect()}
    assert all([(s["kind"], s["by_pattern"]) for s in rows[i]] == [("phone", True)] for i in range(60))
    assert ("phone", False) in {(s["kind"], s["by_pattern"]) for s in rows[60]}


def test_the_sequence_model_finds_secrets(spark):
    # Made-up tokens. A commit's name looks like one, but gives nothing away.
    secrets = ['token = "{}" of', "token = '{}', and", "my_key={}", 'use token = "{}"### now']
    tokens = [f"{i:x}7f3a9c{i * 77777:x}e4b1d05c8a62f{i}" for i in range(101, 141)]
    texts = [secrets[i % 3].format(t) if i % 3 < 2 else f"set {secrets[i % 4].format(t)} here" for i, t in enumerate(tokens)]
    plain = ["commit 9e107d9d372bb6826bd81d3542a419d6 has the fix", "the year 2019 was dry", "width = 1200 of it"]
    rows = pii.find(documents(spark, texts + plain), pii.fit(pii.labelled_table(spark))).orderBy("doc_id").collect()
    found = [[t[s.start : s.end] for s in r.spans if s.kind == "secret"] for t, r in zip(texts, rows)]
    right = sum(any(token in span for span in spans) for token, spans in zip(tokens, found))
    assert right >= 36 and not any(r.spans for r in rows[len(texts) :])


def test_the_sequence_model_finds_phone_numbers_without_a_plus_sign(spark):
    # Made-up numbers.
    texts = ["You can reach the office at (555) 867-5309 until five", "Ask for Tom, 555-240-1188, about the boat", "In 2019 the 555 members met 12 times, from 10:30 to 12:00"]
    rows = pii.find(documents(spark, texts), pii.fit(pii.labelled_table(spark))).orderBy("doc_id").collect()
    assert [[(s["kind"], t[s["start"] : s["end"]]) for s in r["spans"]] for t, r in zip(texts, rows, strict=True)] == [[("phone", "(555) 867-5309")], [("phone", "555-240-1188")], []]
    assert len({pii.shape(w) for w in ("12", "555", "2019", "12345")}) == 4


def test_similar_documents_equal_brute_force_in_split_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 400)
    pick, texts = random.Random(8), []
    for group in range(5):
        base = prose(group, 90).split()
        for _ in range(9):
            own = list(base)
            for _ in range(pick.randrange(4)):
                own[pick.randrange(90)] = "changed"
            texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper(), "two words", "two words", "", None]
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or len(a & b) >= 0.8 * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
                if a != b:
                    links[i].add(frozenset(b))
                    links[j].add(frozenset(a))
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicates.classes(documents(spark, texts)).collect()}
    assert got == {i: (root(i), len(links[i])) for i in range(len(texts))}


def test_one_in_ten_thousand_just_similar_pairs_shares_no_band_at_most():
    bands, rows = near_duplicates.banding(near_duplicates.SIMILARITY, near_duplicates.RECALL)
    assert (1 - 0.8**rows) ** bands <= 0.0001


def test_notices_match_their_mandatory_wording_only(spark):
    texts = ["Released under the terms of the\nMIT License.", "the MIT-licence", "Licensed under the Apache License; version 2.0", "Licensed under the Apache License, version 3.0", "GNU Lesser General public LICENSE!"]
    rows = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(p["label"], p["start"]) for p in r["phrases"]] for r in rows] == [[("mit", 6)], [], [("apache", 3)], [("apache", 3)], [("gpl", 2)]]
    assert [[(p["label"], p["start"], p["end"]) for p in r["notices"]] for r in rows] == [[("mit", 0, 8)], [], [("apache", 0, 8)], [], []]
    assert [r["n_words"] for r in rows] == [8, 3, 8, 8, 5]


def test_notices_wrapped_between_any_words_are_found(spark):
    notice = "Redistribution\n// and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    granted = "Permission\n * is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"
    rows = licenses.scan(documents(spark, ["// " + notice, granted])).orderBy("doc_id").collect()
    assert [[p["label"] for p in r["notices"]] for r in rows] == [["bsd"], ["mit"]]


def test_notices_of_further_licenses_are_found(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Creative Commons Attribution is a family of licenses": None,
    }
    rows = licenses.scan(documents(spark, list(notices))).orderBy("doc_id").collect()
    assert [[p["label"] for p in r["notices"]] for r in rows] == [[label] if label else [] for label in notices.values()]


def test_every_template_passes_the_first_look():
    for template in licenses.COMPILED:
        wording = b" ".join(template.words[i] for i in range(len(template.words)) if template.words[i])
        assert licenses.TELLING.search(wording.replace(b" ", b",\n * ").upper())


def test_reordered_benchmark_passages_are_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 300)
    item = prose(50, 40).split()
    benchmark = spark.createDataFrame([(i, prose(50 + i, 40)) for i in range(5)] + [(9, prose(50, 40))], "item_id int, text string")
    texts = [" ".join([*item[20:], "then", *item[:20]]).upper(), " ".join(item[:15]), " ".join(item[i] for i in range(0, 40, 2)), prose(99, 500), "before " + " ".join(item) + " after"]
    got = {(r["doc_id"], r["item_id"], r["coverage"]) for r in decontamination.find(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 1.0), (0, 9, 1.0), (4, 0, 1.0), (4, 9, 1.0)}
