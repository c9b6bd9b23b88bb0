"""Shared lines, spelling variants and whitened vectors against plain versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockyard.llm import line_dedup, spelling_variants, whitening

BLANKS = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def line_texts():
    rng = random.Random(3)
    shared = ["This line is long enough to count as shared, ÀÉ %d" % i for i in range(6)]
    texts = [None, "", "\n", "\n\n", shared[0]]
    for i in range(60):
        lines = [rng.choice(shared) if rng.random() < 0.4 else rng.choice(("short", "", "a line of its own that is long enough %d" % rng.randrange(40)))
                 for _ in range(rng.choice((1, 3, 70, 200)))]
        texts.append("\n".join(rng.choice(("", " ", "\t")) + rng.choice((x, x.translate(UPPER).upper() if x.isascii() else x)) + rng.choice(("", "\r")) for x in lines))
    return texts


def test_shared_lines(spark):
    texts = line_texts()
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + [rows[7]], "doc_id long, text string, lines string, place string")
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    want = Counter()
    for i, t in enumerate(texts + [texts[7]]):
        i = i if i < len(texts) else 7
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.drop_shared_lines(table)
    assert got.columns == ["doc_id", "text", "place", "lines"]
    assert Counter((r.doc_id, *r.lines) for r in got.collect()) == want
    assert any(dropped for _, _, dropped, _ in want)


def test_shared_lines_without_ids_and_rows(spark):
    line = "one line that is certainly longer than forty letters"
    table = spark.createDataFrame([(None, f"{line}\n{i}") for i in range(6)], "doc_id long, text string")
    assert {r.lines.n_dropped for r in line_dedup.drop_shared_lines(table).collect()} == {0}
    table = table.unionByName(spark.createDataFrame([(i, line + "\nend") for i in range(5)], table.schema))
    assert {(r.doc_id, r.lines.kept[-3:], r.lines.n_dropped) for r in line_dedup.drop_shared_lines(table).collect() if r.doc_id is not None} == {
        (i, "end", int(i != 4)) for i in range(5)}
    assert line_dedup.drop_shared_lines(table.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts, ratio=2):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) if x else None for w, x in near.items()}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_spelling_variants(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice((5, 6, 7)))) for _ in range(150)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "b" * 12, "b" * 13, "zzzzz", "abcd"]
    counts = {w: 3 * 2 ** rng.randrange(6) for w in words}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("twice",), ("twice",)]
    got = spelling_variants.group_spellings(spark.createDataFrame(rows, "word string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, got.collect())) == Counter(plain_forms({w: n for w, n in counts.items() if len(w) >= 5}))
    assert spelling_variants.group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    texts = [None, "", "12 .", "Été, l'ÉTÉ\nÀ×b1c Āb", "x" * 100000]
    table = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = [(i, "".join(c.lower() if c.isascii() else c for c in run)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(spelling_variants.letter_runs(table).select("doc_id", "word").collect()) == sorted(want)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [7, 7, 7, 1, 1, 1], [1, 1, 1, 1, 1, 1], [1e6, 1, 1e-6, 0, 0, 0], [3, 3 - 1e-9, 1, 1, 1, 1]])
def test_top_components(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, axes = whitening.top_components(a, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], rtol=0, atol=1e-13 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-13)
    assert np.abs(a @ axes - axes * found).max() < 1e-13 * max(values)


def test_whitening(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    x[50:150] = x[50]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] + [0.5] * 11), (903, [float("inf")] * 12), (904, []), (905, [1.0] * 3)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = whitening.whiten(table).toPandas().sort_values(["component", "vec_id"])
    whole = np.floor(x.astype(float) * 256).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 1200 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(4):
        part = got[got["component"] == k + 1]
        want = (whole - total / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(part["whitened"] - want).max(), np.abs(part["whitened"] + want).max()) < 1e-9
        assert np.allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        assert (part["deviation"].to_numpy() == ((n * whole - total)**2).sum(1)).all()
    assert whitening.whiten(table.limit(0)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], table.schema)).collect()
    assert [(r.whitened, r.deviation, r.n) for r in same] == [(None, 0, 1)] * 4
