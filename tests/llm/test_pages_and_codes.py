"""Main texts of pages, codes of vectors and hard negatives, against plain versions on made-up rows."""

import hashlib
import itertools

import numpy as np
import pytest

from casetrend.llm import hard_negatives, page_text, vector_codes
from casetrend.llm.page_examples import labelled_pages

# ------------------------------------------------------------------ main text


@pytest.fixture(scope="module")
def page_model():
    return page_text.fit(labelled_pages())


def test_blocks_of_broken_markup():
    page = "<p>a <b>b</b>c<br>d &amp; e&nbsp;f<p>g<!-- <p>no --><script>'</p>'</script> <li>h<li><a href='x>y'>i</a></ul></div>j<div class=\"a\">k < l</div><div unclosed"
    assert [b.text for b in page_text.blocks(page)] == ["a bc d & e f", "g", "h", "i", "j", "k < l"]
    assert page_text.blocks("") == [] and page_text.blocks("<div>" * 50_000) == []


def test_held_out_pages_are_mostly_right():
    pages, right, total = labelled_pages(), 0, 0
    for i, page in enumerate(pages):
        model = page_text.fit(pages[:i] + pages[i + 1 :], steps=150)
        found = page_text.blocks(page)
        kinds = model.decode([model.scores(found)])[0]
        right, total = right + sum(k == b.main for k, b in zip(kinds, found)), total + len(found)
    assert right / total >= 0.85


def test_decoding_finds_the_most_likely_kinds():
    rng = np.random.default_rng(0)
    model = page_text.PageModel({}, np.zeros((0, 2)), rng.normal(size=(2, 2)))
    pages = [rng.normal(size=(n, 2)) for n in (0, 1, 2, 5, 9, 8, 5, 3)]

    def score(page, kinds):
        return sum(page[i, k] for i, k in enumerate(kinds)) + sum(model.move[a, b] for a, b in zip(kinds, kinds[1:]))

    for page, got in zip(pages, model.decode(pages)):
        want = max(itertools.product((0, 1), repeat=len(page)), key=lambda kinds: score(page, kinds))
        assert tuple(got.astype(int)) == want


def test_every_page_gets_its_text(spark, page_model):
    article = "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One &amp; two\n three.</p></article><footer>Imprint</footer>"
    long = "<article>" + "<p>A sentence of the article.</p>" * 20_000 + "</article><footer>Imprint</footer>"
    rows = [(1, "u", article, "x"), (1, "u", article, "x"), (2, None, None, None), (3, "v", "", ""), (4, "w", long, "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted(map(tuple, page_text.extract(pages, page_model).collect()), key=repr)
    want = " ".join(["A sentence of the article."] * 20_000)
    text = "Title One & two three."
    assert got == [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0), (4, "w", want, len(want))]
    assert page_text.extract(pages.limit(0), page_model).count() == 0


# -------------------------------------------------------------------- vectors


def _vectors(n, width=16, clusters=6, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, width))
    return [(i, (centres[i % clusters] + rng.normal(size=width) * 0.4).tolist(), int(i % clusters)) for i in range(n)]


SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _plain_codes(rows, levels, parts, entries, rounds):
    x = np.floor(levels * np.array([r[1] for r in rows])).astype(np.int64)
    width, codes, errors, components = x.shape[1] // parts, [], 0, []
    for p in range(parts):
        own = x[:, p * width : (p + 1) * width]
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            apart = ((own[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            for e in range(len(book)) if turn < rounds else ():
                if (nearest == e).any():
                    book[e] = own[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        components += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), digest) for i, r in enumerate(rows)}


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_those_of_a_plain_version(spark, n):
    rows = _vectors(n)
    unusable = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 8, 1), (903, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + rows[:3] + unusable, SCHEMA).selectExpr("*", "'x' AS entry").repartition(3)
    got = vector_codes.encode(table, parts=4, entries=8, rounds=3).collect()
    assert {r.vec_id: (r.code, r.error, r.codebooks_sha256) for r in got} == _plain_codes(rows, 4096, 4, 8, 3)
    by_label = {label: sum(r.error for r in got if r.vec_id % 6 == label) for label in range(6)}
    assert len(got) == n and all(r.label_error == by_label[r.vec_id % 6] for r in got)


def test_codes_of_nothing_and_of_equal_vectors(spark):
    assert vector_codes.encode(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [0.5] * 8, None) for i in range(40)], SCHEMA)
    assert {(r.code, r.error, r.label_error) for r in vector_codes.encode(same, rounds=2).collect()} == {("00" * 8, 0, 0)}


def test_neighbours_on_the_curve_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = hard_negatives.hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def _plain_negatives(rows, anchors, positives=5, negatives=3):
    x, ids, labels = np.array([r[2] for r in rows]), np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found += [(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_negatives_equal_those_of_a_plain_version(spark, monkeypatch):
    # Small blocks and tasks, so that many of each take part.
    for name, value in (("TASK_BLOCKS", 4), ("TASK_ANCHORS", 9)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = [(i, label, np.floor(8 * np.array(v)).astype(int).tolist()) for i, v, label in _vectors(400, width=8)]
    rows += [(1000 + i, 3, rows[3][2]) for i in range(40)]  # many equal vectors
    table = spark.createDataFrame(rows + rows[:5], "id bigint, label int, vector array<bigint>")
    got = hard_negatives.mine(table, table.where("id % 10 = 0"), block_rows=7)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 1.0], 1), (1, [1.0, 0.9], 1), (2, [0.9, 0.9], None), (3, None, 2), (4, [float("nan")] * 2, 2)], SCHEMA)
    usable = hard_negatives.labelled_vectors(table)
    assert [r.id for r in usable.orderBy("id").collect()] == [0, 1]
    assert hard_negatives.mine(usable, usable).count() == 0
    assert hard_negatives.mine(usable.limit(0), usable.limit(0)).count() == 0
