"""Operations on documents against plain versions of themselves, on rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockyard.llm import (mixing, packing, quality_classifier, quality_rules, repeated_passages, secrets,
                           shingle_join, suffix_tree_lm, token_counts)
from stockyard.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, quality string, secrets string, mix string"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def made_up_texts():
    rng = random.Random(5)
    names = [a + b for a in ("ka", "lo", "mi", "su", "té") for b in ("ra", "no", "vi", "che")]
    prose = lambda n: " ".join(rng.choice(names) + rng.choice(("", "", ",", ".\n")) for _ in range(n))
    whole, shared = prose(200), prose(60)
    near = whole.split(" ")
    near[50] = "changed"
    return [None, "", " \n\t ", "one", "One", "a b c d", whole, whole, " ".join(near), "other " + whole, shared, prose(40) + shared,
            prose(90) + shared + prose(90), prose(30000), "same line\n" * 80, "ab" * 400, "no break  two   blanks ",
            "<|endoftext|>", "one <|endoftext|> two<|endoftext|>\n<|endoftext", prose(30) + " <|endoftext|>" + prose(30),
            # Invented credentials.
            "x PASSWORD: 'aaaabbbbccccdddd' AKIA" + "B" * 16, "token=short 0123456789abcdef0", "secret=secret:abcdefghijklmnop"]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    made = [(i, t, ("b", "a", None)[i % 3]) for i, t in enumerate(texts)]
    return made + [made[6], (None, "null id", "a"), (None, None, None), (6, "another text with id six", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def counted(frame):
    return Counter(map(tuple, frame.collect()))


def test_quality_measures(docs, none, rows):
    def plain(text):
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 100 * len(inside) > 50 * len(w)
        return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside), failed)

    m = "quality.measures."
    got = quality_rules.judge(docs).select("doc_id", *[m + c for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "quality.base_failed")
    assert counted(got) == Counter((i, *plain(t)) for i, t, _ in rows)
    assert quality_rules.judge(none).count() == 0


def test_secrets(docs, none, rows):
    def plain(text):
        found = []
        for rank, rule in enumerate(secrets.RULES):
            found += [(m.start(), rank, m.end(), rule.name) for m in re.finditer(rule.pattern, text or "")
                      if len(m.group(rule.group)) >= rule.least]
        return tuple(sorted(found))

    got = secrets.find_secrets(docs).select("doc_id", "secrets").collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.secrets))) for r in got) == Counter((i, plain(t)) for i, t, _ in rows)
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert all(not r.secrets for r in secrets.find_secrets(clean).collect())
    assert secrets.find_secrets(none).count() == 0


def test_mix_meets_targets(docs, none, rows):
    mixed = mixing.mix(docs)
    got = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=5)
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size
    assert counted(mixed.select("doc_id", "mix.taken")) == counted(mixing.mix(docs).select("doc_id", "mix.taken"))
    times = Counter()
    for r in mixed.collect():
        times[r.doc_id, r.text] += int(r.mix.taken / r.mix.size + 0.5) if r.mix.size else 1
    assert Counter((r.doc_id, r.text) for r in mixing.repeat(mixed).collect()) == +times
    assert mixing.mix(none).count() == 0


def test_packing_keeps_every_token(docs, none, rows, ranks):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    got = packing.pack(packing.token_pieces(docs, ranks, with_ids=True)).collect()
    texts, found = defaultdict(list), Counter()
    for r in sorted(got, key=lambda r: (str(r.doc_id), r.sequence_id, r.offset)):
        assert r.length == len(r.ids) <= 1024 and (r.piece == 0 or r.length == 1024)
        found.update((r.doc_id, r.start + k, t) for k, t in enumerate(r.ids))
    want = Counter()
    for i, t, _ in rows:
        want.update((i, k, x) for k, x in enumerate([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]))
    assert found == want
    for r in got:
        texts[r.sequence_id].append((r.offset, r.length))
    for places in texts.values():
        ends = [0, *[a + n for a, n in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(packing.token_pieces(none, ranks)).count() == 0


def test_token_counts_equal_greedy_matching(docs, none, rows, ranks):
    pieces = set(token_counts.byte_pieces(ranks))
    longest = max(map(len, pieces))

    def greedy(word):
        n = 0
        while word:
            size = next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in pieces)
            word, n = word[size:], n + 1
        return n

    want = Counter((i, len(w), sum(greedy(b" " + x.encode()) for x in w)) for i, t, _ in rows for w in [WORD.findall(t or "")])
    assert counted(token_counts.count_tokens(docs, ranks)) == want
    match = token_counts.LongestMatch([b"a", b"abcdx", b"b", b"c", b"cdy", b"d"])
    assert [match.count(w) for w in (b"abcd", b"abcdx", b"abcdya", b"")] == [4, 1, 4, 0]


def test_shingle_components(docs, none, rows):
    sets = {}
    for i, t, _ in rows:
        w = words(t)
        sets[i, t] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i, _, _ in rows}
    for _ in rows:
        for (i, _), a in sets.items():
            for (j, _), b in sets.items():
                if None not in (i, j) and a & b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert counted(shingle_join.similar_documents(docs)) == Counter((i, len(sets[i, t]), component[i]) for i, t, _ in rows)
    assert shingle_join.similar_documents(none).count() == 0


def without_repeats(rows):
    bodies = [(i, (t or "").encode()) for i, t, *_ in rows]
    times = Counter(b[k:k + 200] for _, b in bodies for k in range(len(b) - 199))
    want = Counter()
    for i, b in bodies:
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if times[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i, len(b), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()] += 1
    return want


def test_repeated_passages(docs, none, rows):
    assert counted(repeated_passages.remove_repeated(docs).drop("kept")) == without_repeats(rows)
    assert repeated_passages.remove_repeated(none).count() == 0


def test_passage_with_many_surroundings_is_not_compared_in_one_place(spark, monkeypatch):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage, most = letters(260), 20_000
    made = [(i, letters(150) + passage + letters(150)) for i in range(1500)]
    whole = repeated_passages.window_hashes

    def bounded(raw, length):
        assert len(raw) <= 10 * most
        return whole(raw, length)

    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", most)
    monkeypatch.setattr(repeated_passages, "window_hashes", bounded)
    got = repeated_passages.remove_repeated(spark.createDataFrame(made, "doc_id long, text string"))
    assert counted(got.drop("kept")) == without_repeats(made)


def test_passages_in_a_long_text_take_little_memory():
    raw = np.random.default_rng(3).integers(97, 123, 4 << 20).astype(np.uint8)
    tracemalloc.start()
    found = repeated_passages.stretches(raw, np.array([0, 1_000_000, len(raw)]), 200)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 15 * len(raw)
    assert (found["last"] - found["first"] + 1).sum() == len(raw) - 2 * 199


def test_repeated_passages_across_pieces_of_long_texts(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = letters(700)
    made = [(1, letters(261_900) + passage + letters(900)), (2, letters(300) + passage), (3, "no" * 500), (4, letters(900))]
    assert counted(repeated_passages.remove_repeated(spark.createDataFrame(made, "doc_id long, text string").coalesce(1)).drop(
        "kept")) == without_repeats(made)


def test_language_scores(docs, none, rows):
    got = suffix_tree_lm.score_texts(docs, F.col("doc_id") != 8).collect()
    seen = Counter(w for i, t, _ in rows if i not in (8, None) for w in [*words(t), " "])
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in got) == Counter(
        (i, len(words(t)) + 1, sum(w in seen for w in [*words(t), " "])) for i, t, _ in rows)
    assert {r.train_tokens for r in got} == {sum(seen.values())} and all(r.score <= 0 for r in got)
    assert suffix_tree_lm.score_texts(none, F.lit(True)).count() == 0


def test_language_contexts_stay_in_a_large_corpus(spark):
    rng = random.Random(6)
    filler = [(i, " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(2000))) for i in range(400)]
    made = spark.createDataFrame([*filler, *[(1000 + i, "rare phrase here") for i in range(10)], (2000, "rare phrase here")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_tree_lm.score_texts(made, F.col("doc_id") < 2000).collect()}
    # Each word but the first follows from the one before it.
    assert got[2000].train_tokens > 800_000 and got[2000].score > got[2000].base_score + 5


def test_language_scores_take_little_disk(spark, docs):
    rng = np.random.default_rng(7)
    codes, words = np.minimum(rng.zipf(1.3, 200_000), 30_000) - 1, rng.integers(0, 2**64, 30_000, np.uint64)
    codes = rng.permutation(30_000)[codes]
    new, ordered = suffix_tree_lm.by_frequency(codes, words)
    assert (ordered[new] == words[codes]).all()
    packed = suffix_tree_lm.pack_numbers(new), suffix_tree_lm.pack_numbers(np.diff(ordered, prepend=np.uint64(0)))
    assert (suffix_tree_lm.unpack_numbers(packed[0], np.int32) == new).all()
    assert sum(map(len, packed)) < 0.85 * (len(pa.compress(codes.astype(np.int32).tobytes(), "zstd", asbytes=True)) + words.nbytes)
    # Counted sequences are gone once the tree is written.
    suffix_tree_lm.score_texts(docs, F.lit(True)).count()
    files = Path(checkpoint_root(spark).removeprefix("file:")).glob("stockyard/*/**/*.parquet")
    assert not any("suffix" in pq.read_schema(f).names for f in files)


def test_classifier_tells_held_out_junk(spark, docs, none):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(("the", "river", "runs", "to", "a", "quiet", "sea.")) for _ in range(80))
    bad = lambda: " ".join(rng.choice(("WIN!!", "$$$", "##", "CLICK")) for _ in range(80))
    made = spark.createDataFrame([(i, bad() if i % 5 == 0 else good()) for i in range(300)], "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("label"))
    model = quality_classifier.fit(made.where("doc_id < 200"), labels.where("doc_id < 200"))
    held = quality_classifier.score(made.where("doc_id >= 200"), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 != 0) for r in held)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(docs, model).collect())
    assert quality_classifier.fit(none, labels) is None and quality_classifier.score(none, None).count() == 0


def test_no_branch_of_a_rule_is_demanded_of_all():
    assert secrets.trigram_query("(foo12|abcd?e?f?g?h?i?j?xyz)") == []
    (needed,) = secrets.trigram_query("(foo|bar)")
    assert sorted(map(sorted, needed)) == [["bar"], ["foo"]]


def test_other_columns_may_have_any_name(spark, rows):
    """Names that the operations use themselves, and one with a dot, pass through unharmed."""
    extra = ["target", "source_size", "_size", "_slot", "_border", "_text", "_words", "_measures", "_rules", "_key", "key", "low", "a.b"]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clashing = spark.createDataFrame([(*r, *extra) for r in rows], plain.schema.fieldNames() + extra)
    for operation, result in ((mixing.mix, "mix"), (quality_rules.judge, "quality"), (secrets.find_secrets, "secrets"),
                              (secrets.redact_secrets, "text")):
        got = operation(clashing)
        assert got.columns[:3 + len(extra)] == clashing.columns
        assert all(tuple(r)[3:3 + len(extra)] == tuple(extra) for r in got.collect())
        assert Counter(map(repr, got.select("doc_id", result).collect())) == Counter(
            map(repr, operation(plain).select("doc_id", result).collect()))


def test_function_words_count_only_where_they_are_known(spark):
    text = " ".join(f"слово{i}" for i in range(80))
    made = spark.createDataFrame([(1, text, "ru"), (2, text, "en-GB"), (3, text, None)], "doc_id long, text string, lang string")
    assert dict(quality_rules.judge(made).select("doc_id", "quality.kept").collect()) == {1: True, 2: False, 3: False}
    assert not quality_rules.judge(made.drop("lang")).where("quality.kept").count()


def test_low_similarities_are_found(spark):
    """Forty pairs of a long text and a part of it, which share 32 % of their shingles."""
    made = []
    for k in range(40):
        w = [f"w{k}x{i}" for i in range(304)]
        made += [(2 * k, " ".join(w)), (2 * k + 1, " ".join(w[:100]))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = dict(shingle_join.similar_documents(docs, least=30).select("doc_id", "component_id").collect())
    assert got == {i: i - i % 2 for i, _ in made}
    assert [shingle_join.surely_shared(p) for p in (30, 75)] == [0, 12]
