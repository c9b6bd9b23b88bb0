"""Text scores by a probabilistic suffix tree over words.

The root knows how often every word of the corpus occurs.  Below it stand contexts of one
or more preceding words; one is kept if what follows it differs from what follows its own
suffix by more than its size explains.  The next word is scored by the longest context that
the preceding words end in; words that are no frequent successors there share what is left
in the proportions of the shorter context.

The corpus is handled in slices with a dictionary each.  Contexts and successors need only a
fixed number of sights, so there are more of them the larger the corpus.  They are known by
hashes and counted by length: a sequence is no more frequent than its parts, so a slice sends
one on only if the same sequence without its first and without its last word was frequent.
Buckets, of which there are more for more tokens, add up what the slices send them and answer
with the frequent ones.  Slices lie in files by number, so they are never shuffled again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import text_slices, word_codes
from stockyard.session import scratch_dir

END = " "  # stands for the end of a text; no word has a blank
SLICE = "slice bigint, ids array<{id}>, learn array<boolean>, starts array<bigint>, codes binary, words binary, seen array<bigint>"
KNOWN = "bucket bigint, slice bigint, size int, keys binary, counts binary, own binary, own_counts binary"
SLICE_BYTES = 16 << 20
LOOK_KEYS = 1 << 19  # asked for at once, which bounds the memory of a search
SCORE_TOKENS = 1 << 18  # scored at once; a longer text is scored alone
BUCKET_KEYS = 1 << 22
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Keys:
    """Hashes as keys: the top ``bits`` name a bucket, 40 more tell the keys of a bucket apart.

    A bucket has some millions of keys at most, so about one in 250,000 shares its key."""

    def __init__(self, bits: int):
        self.bits, self.whole = np.uint64(bits), ~np.uint64((1 << max(24 - bits, 0)) - 1)

    def pack(self, keys: np.ndarray) -> bytes:
        """Sorted keys of a bucket by the steps between them, whose leading bytes are mostly zero."""
        steps = np.diff((keys << self.bits) >> np.uint64(24), prepend=np.uint64(0))
        columns = steps.view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()
        return len(keys).to_bytes(4, "little") + pa.compress(columns, "zstd", asbytes=True) if len(keys) else b""

    def unpack(self, packed: bytes, bucket: int) -> np.ndarray:
        wide = np.zeros((int.from_bytes(packed[:4], "little"), 8), np.uint8)
        if packed:
            wide[:, :5] = np.frombuffer(pa.decompress(packed[4:], 5 * len(wide), "zstd", asbytes=True), np.uint8).reshape(5, -1).T
        low = (np.cumsum(wide.view(np.uint64).ravel(), dtype=np.uint64) << np.uint64(24)) >> self.bits
        return low | np.uint64(bucket) << (np.uint64(64) - self.bits)

    def table(self, rows: pa.Table, *columns: tuple[str, type]) -> list[np.ndarray]:
        """The keys of all rows in order, and the columns that go with them."""
        keys = [self.unpack(k, b) for k, b in zip(rows["keys"].to_pylist(), rows["bucket"].to_pylist())]
        keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(keys)
        return [keys[order]] + [np.frombuffer(b"".join(rows[c].to_pylist()), kind)[order] for c, kind in columns]


def look(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, missing) -> np.ndarray:
    """The value of each asked key among sorted ``keys``."""
    out = np.full(len(asked), missing)
    if len(keys):
        # Most keys are not there; a table of their leading bits spares these the search.
        shift = np.uint64(64 - min(24, len(keys).bit_length() + 3))
        leading = np.zeros(1 << int(np.uint64(64) - shift), bool)
        leading[keys >> shift] = True
        for begin in range(0, len(asked), LOOK_KEYS):
            part = asked[begin:begin + LOOK_KEYS]
            asked_at = np.flatnonzero(leading[part >> shift])
            part = part[asked_at]
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            hit = keys[at] == part
            out[begin + asked_at[hit]] = values[at[hit]]
    return out


def sequences(words: np.ndarray, upto: int) -> Iterator[np.ndarray]:
    """For each length up to ``upto``, the hash of the word sequence that ends at each place.

    One length follows from the one before, so that no more than two need be in memory."""
    h = words
    yield h
    for _ in range(1, upto):
        h = np.append(np.uint64(0), h[:-1])
        h *= _ODD
        h += words
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h ^= h >> np.uint64(shift)
            h *= np.uint64(factor)
        h ^= h >> np.uint64(31)
        yield h


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers by their first bytes, second bytes and so on, of which the leading ones are mostly zero."""
    columns = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(columns, "zstd", asbytes=True)


def unpack_numbers(packed: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    columns = np.frombuffer(pa.decompress(packed[4:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(columns.reshape(size, n).T).view(kind).ravel()


def by_frequency(codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same text with small codes for frequent words, and ``words`` in the order of the new codes.

    Words about as frequent as each other stand by hash, so that both codes and steps between hashes are small."""
    order = np.lexsort((words, -np.frexp(np.bincount(codes, minlength=len(words)))[1]))
    new = np.empty(len(words), np.int32)
    new[order] = np.arange(len(words), dtype=np.int32)
    return new[codes], words[order]


def _slices(docs: DataFrame, learn: Column) -> DataFrame:
    """Documents as numbers of the words of a slice, with the words' hashes and their counts in
    documents to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in text_slices(batch, most=SLICE_BYTES)):
            codes, at, known = word_codes(part.column(1))
            words = pd.util.hash_array(np.array(known.to_pylist() + [END], object), categorize=False)
            codes, words = by_frequency(np.insert(codes, at[1:], len(words) - 1), words)
            starts = at + np.arange(len(at))
            use = np.repeat(np.asarray(part.column(2)), np.diff(starts))
            row = [number, part.column(0).to_pylist(), part.column(2).to_pylist(), starts,
                   pack_numbers(codes), pack_numbers(np.diff(words, prepend=np.uint64(0))),
                   np.bincount(codes[use], minlength=len(words))]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)
            number += 1

    kind = docs.schema["doc"]
    names = ["slice", "ids", "learn", "starts", "codes", "words", "seen"]
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.dataType.simpleString()]
    types = [pa.int64(), pa.list_(id_type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return docs.select("doc", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        run, SLICE.format(id=kind.dataType.simpleString()))


def _hashes(packed: bytes) -> np.ndarray:
    """The hashes of a slice's distinct words."""
    return np.cumsum(unpack_numbers(packed, np.uint64), dtype=np.uint64)


def _codes(row: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's text starts, word codes and hashes of its distinct words."""
    starts = np.asarray(row["starts"].combine_chunks().flatten())
    return starts, unpack_numbers(row["codes"][0].as_py(), np.int32), _hashes(row["words"][0].as_py())


def _keys_of(starts: np.ndarray, words: np.ndarray, upto: int, keys: Keys) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """The ``sequences`` of texts as keys, and the place of each word in its text.

    A sequence of n words lies inside a text if that place is at least n - 1."""
    place = np.arange(len(words), dtype=np.int32) - np.repeat(starts[:-1].astype(np.int32), np.diff(starts))
    return (h & keys.whole for h in sequences(words, upto)), place


def _sent(number: int, found: np.ndarray, counts: np.ndarray, keys: Keys) -> pa.Table:
    """Sorted keys of a slice with their counts, a row for each bucket that gets any."""
    buckets, at = np.unique(found >> (np.uint64(64) - keys.bits), return_index=True)
    ends = np.append(at[1:], len(found))
    return pa.table([pa.array(buckets.astype(np.int64)), pa.array(np.full(len(at), number, np.int64)),
                     pa.array([keys.pack(found[i:j]) for i, j in zip(at, ends)], pa.binary()),
                     pa.array([counts[i:j].astype(np.int32).tobytes() for i, j in zip(at, ends)], pa.binary())],
                    ["bucket", "slice", "keys", "counts"])


SENT = "bucket bigint, slice bigint, keys binary, counts binary"


def _words(slices: DataFrame, keys: Keys) -> DataFrame:
    """The words of each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, first = np.unique(_hashes(row["words"]) & keys.whole, return_index=True)
            yield from _sent(row["slice"], words, np.array(row["seen"])[first], keys).to_batches()

    return slices.select("slice", "words", "seen").mapInArrow(run, SENT)


def _longer(slices: DataFrame, known: DataFrame, size: int, least: int, keys: Keys) -> DataFrame:
    """The sequences of ``size`` words of each slice whose shorter parts are frequent."""
    def run(row: pa.Table, known: pa.Table) -> pa.Table:
        starts, codes, words = _codes(row)
        found, place = _keys_of(starts, words[codes], size, keys)
        last, whole = islice(found, size - 2, None)
        shorter, *counts = keys.table(known, *[("counts", np.int32)] * (size == 2))  # of longer ones only frequent keys are known
        part = look(shorter, counts[0] >= least if counts else np.ones(len(shorter), bool), last, False)
        here = part & np.append(False, part[:-1]) & (place >= size - 1)
        learn = np.repeat(np.asarray(row["learn"].combine_chunks().flatten()), np.diff(starts))[here]
        sent, own = np.unique(whole[here], return_inverse=True)
        return _sent(row["slice"][0].as_py(), sent, np.bincount(own[learn], minlength=len(sent)), keys)

    return (slices.select("slice", "learn", "starts", "codes", "words").groupBy("slice")
            .cogroup(known.select("slice", "bucket", "keys", *["counts"] * (size == 2)).groupBy("slice")).applyInArrow(run, SENT))


def _add_up(sent: DataFrame, size: int, least: int, keys: Keys) -> DataFrame:
    """What each slice sent, as far as all slices together have it ``least`` times, with the whole
    ``counts``.  One slice for each key has it among its ``own`` too."""
    def run(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        parts = [keys.unpack(k, bucket) for k in rows["keys"].to_pylist()]
        each, first, own = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        total = np.bincount(own, np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32), len(each))
        total = np.minimum(total, 2**31 - 1).astype(np.int32)
        ends = np.cumsum([len(p) for p in parts])
        found = [o[total[o] >= least] for o in np.split(own, ends[:-1])]
        first = np.sort(first[total >= least])
        mine = [own[first[i:j]] for i, j in zip(*(np.searchsorted(first, e) for e in (np.append(0, ends[:-1]), ends)))]
        blobs = [pa.array([f(k) for k in part], pa.binary()) for part in (found, mine)
                 for f in (lambda k: keys.pack(each[k]), lambda k: total[k].tobytes() if size == 1 or part is mine else b"")]
        return pa.table([rows["bucket"], rows["slice"], pa.array(np.full(len(parts), size, np.int32)), *blobs],
                        ["bucket", "slice", "size", "keys", "counts", "own", "own_counts"])

    return sent.groupBy("bucket").applyInArrow(run, KNOWN)


def _named(slices: DataFrame, known: DataFrame, least: int, depth: int, keys: Keys) -> DataFrame:
    """Each frequent sequence once: ``key``, ``size``, ``count``, and the keys of it without its last
    word (``context``) and without its first (``suffix``)."""
    def run(row: pa.Table, known: pa.Table) -> pa.Table:
        starts, codes, words = _codes(row)
        found, place = _keys_of(starts, words[codes], depth + 1, keys)
        out, shorter = [], None
        for n, h in enumerate(found):
            mine, counts = keys.table(known.filter(pc.equal(known["size"], n + 1)), ("counts", np.int32))
            count = look(mine, counts, h, np.int32(0))
            hit = np.flatnonzero((count >= least) & (place >= n))
            hit = hit[np.unique(h[hit], return_index=True)[1]]
            shorter = h if shorter is None else shorter
            out.append(pa.table([h[hit].view(np.int64), np.full(len(hit), n + 1), count[hit].astype(np.int64), shorter[hit - 1].view(np.int64),
                                 shorter[hit].view(np.int64)], ["key", "size", "count", "context", "suffix"]))
            shorter = h
        return pa.concat_tables(out)

    own = known.where("length(own) > 0").select("slice", "bucket", "size", F.col("own").alias("keys"), F.col("own_counts").alias("counts"))
    return (slices.select("slice", "starts", "codes", "words").groupBy("slice").cogroup(own.groupBy("slice"))
            .applyInArrow(run, "key bigint, size bigint, count bigint, context bigint, suffix bigint"))


def grow(named: DataFrame, tokens: int, log_all: float, depth: int, at: str) -> DataFrame:
    """The tree below the root: ``log_p`` of a ``key``'s last word after the others, if these are a kept
    context, and ``log_rest`` if the key is one itself, in a row each."""
    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{at}/{name}")
        return named.sparkSession.read.parquet(f"{at}/{name}")

    level, tree = named.where("size = 1").select("key", "count", (F.log(F.col("count") + 0.1) - float(log_all)).alias("log_p")), []
    for n in range(1, depth + 1):
        own = F.log((F.col("count") - 0.5) / F.col("of"))
        # Joined by context last, the rows can be summed by context and get the sums where they are.
        after = (named.where(F.col("size") == n + 1)
                 .join(level.select(F.col("key").alias("suffix"), F.col("log_p").alias("shorter")), "suffix")
                 .join(level.select(F.col("key").alias("context"), F.col("count").alias("of")), "context")
                 .select("key", "context", "count", "of", "shorter", own.alias("own")))
        # Keep the contexts whose successors differ enough from their suffix's.
        left = lambda x: F.log(F.greatest(1 - F.sum(F.exp(x)), F.lit(1e-12)))
        sums = after.groupBy("context").agg(
            (left("own") - left("shorter")).alias("log_rest"), F.sum(F.col("count") * (F.col("own") - F.col("shorter"))).alias("gain"),
            (F.max("of") - F.sum("count")).alias("others"), F.count("*").alias("successors"))
        contexts = sums.where(F.col("gain") + F.col("others") * F.col("log_rest") > (F.col("successors") + 1) * float(
            np.log(max(tokens, 2)) / 2)).select("context", "log_rest")
        used = F.col("log_rest").isNotNull()
        level = kept(after.join(contexts, "context", "left").select(
            "key", "count", F.when(used, F.col("own")).otherwise(F.col("shorter")).alias("log_p"),
            F.when(used, F.col("context")).alias("context"), "log_rest"), f"level{n}")
        none = F.lit(None).cast("double")
        tree += [level.where("context is not null").select("key", "log_p", none.alias("log_rest")),
                 level.where("context is not null").groupBy(F.col("context").alias("key")).agg(
                     none.alias("log_p"), F.max("log_rest").alias("log_rest"))]
    every = tree[0]
    for part in tree[1:]:
        every = every.unionByName(part)
    return every


def _answers(known: DataFrame, tree: DataFrame, keys: Keys) -> DataFrame:
    """For each slice and bucket, those of the slice's keys that the tree has, with ``log_p`` and ``log_rest``."""
    def run(asked: pa.Table, known: pa.Table) -> pa.Table:
        mine, own = np.unique(np.asarray(known["key"]).astype(np.int64).view(np.uint64), return_inverse=True)
        log_p, log_rest = np.full((2, len(mine)), np.nan, np.float32)
        for column, values in (("log_p", log_p), ("log_rest", log_rest)):
            given = np.flatnonzero(np.asarray(known[column].is_valid()))
            values[own[given]] = known[column].to_numpy()[given]
        out = []
        for number, bucket, packed in zip(*(asked[c].to_pylist() for c in ("slice", "bucket", "keys"))):
            at = look(mine, np.arange(len(mine)), keys.unpack(packed, bucket), -1)
            at = at[at >= 0]
            if len(at):
                out.append((number, bucket, keys.pack(mine[at]), log_p[at].tobytes(), log_rest[at].tobytes()))
        columns = list(zip(*out)) or [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.binary()] * 3))],
                        ["slice", "bucket", "keys", "log_p", "log_rest"])

    bucket = F.shiftrightunsigned("key", 64 - int(keys.bits)).cast("bigint").alias("bucket")
    return (known.select("bucket", "slice", "keys").groupBy("bucket").cogroup(tree.select(bucket, "*").groupBy("bucket"))
            .applyInArrow(run, "slice bigint, bucket bigint, keys binary, log_p binary, log_rest binary"))


def _deal(frame: DataFrame, column: str, path: str, name: str) -> None:
    """Add the rows to a table dealt by ``column``, so that they can be grouped by it without a shuffle."""
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frame.write.mode("append").option("compression", "zstd").bucketBy(tasks, column).option("path", path).saveAsTable(name)


def _score(slices: DataFrame, known_name: str, least_count: int, depth: int, at: str) -> DataFrame:
    """The scores of all texts in ``slices``, with what is found on the way written below ``at`` and
    known sequences in the table ``known_name``."""
    spark = slices.sparkSession

    total = slices.agg(F.coalesce(F.sum(F.element_at("starts", -1)), F.lit(0))).first()[0]
    keys = Keys(max(7, int(total // BUCKET_KEYS).bit_length()))

    def known(sent: DataFrame, size: int, least: int) -> DataFrame:
        _deal(_add_up(sent, size, least, keys), "bucket", f"{at}/known", known_name)
        return spark.table(known_name).where(F.col("size") == size)

    words = shorter = known(_words(slices, keys), 1, 1)
    for size in range(2, depth + 2):
        shorter = known(_longer(slices, shorter, size, least_count, keys), size, least_count)
    every = spark.table(known_name)
    distinct = words.agg(F.coalesce(F.sum(F.length("own_counts") / 4), F.lit(0)).cast("long")).first()[0]
    tokens = slices.select(F.aggregate("seen", F.lit(0).cast("long"), lambda s, x: s + x).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log_all = np.log(tokens + 0.1 * (distinct + 1))
    named = scratch_dir(spark, "sequences")
    _named(slices, every, least_count, depth, keys).write.option("compression", "zstd").parquet(named)
    tree = grow(spark.read.parquet(named), tokens, log_all, depth, at)
    # The tree is written, so its sequences need no longer take up the disk.
    folder = spark._jvm.org.apache.hadoop.fs.Path(named)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    known_here = _answers(every, tree, keys).unionByName(words.select("slice", "bucket", "keys", "counts"), allowMissingColumns=True)

    def score(row: pa.Table, known: pa.Table) -> pa.Table:
        starts, codes, words = _codes(row)
        word, count = keys.table(known.filter(pc.is_valid(known["counts"])), ("counts", np.int32))
        mine, log_p, log_rest = keys.table(known.filter(pc.is_null(known["counts"])), ("log_p", np.float32), ("log_rest", np.float32))
        seen_words = look(word, count, words & keys.whole, np.int32(0))

        def texts(starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
            found, place = _keys_of(starts, words[codes], depth + 1, keys)
            seen = seen_words[codes]
            base = np.log(seen + 0.1) - log_all
            best, context = base.copy(), next(found)
            for n, h in enumerate(found, 1):
                rest = np.append(np.float32(np.nan), look(mine, log_rest, context[:-1], np.float32(np.nan)))
                here = np.flatnonzero((place >= n) & ~np.isnan(rest))
                after = look(mine, log_p, h[here], np.float32(np.nan))
                best[here] = np.where(np.isnan(after), best[here] + rest[here], after)
                context = h
            total = lambda x: np.add.reduceat(x, starts[:-1])
            return total((seen > 0).astype(np.int64)), total(base) / np.log(10), total(best) / np.log(10)

        scored, at, n = [], 0, len(starts) - 1
        while at < n:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + SCORE_TOKENS, "right")) - 1)
            scored.append(texts(starts[at:end + 1] - starts[at], codes[starts[at]:starts[end]]))
            at = end
        n_known, base, best = map(np.concatenate, zip(*scored))
        return pa.table([row["ids"].combine_chunks().flatten(), np.diff(starts), n_known, np.full(n, tokens), base, best],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = slices.schema["ids"].dataType.elementType.simpleString()
    return (slices.select("slice", "ids", "starts", "codes", "words").groupBy("slice").cogroup(known_here.groupBy("slice"))
            .applyInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))


def score_texts(docs: DataFrame, learn: Column, least_count: int = 3, depth: int = 3, text: str = "text",
                doc_id: str = "doc_id") -> DataFrame:
    """For each row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` and ``score``, log10 probabilities of the text by word frequency and by the tree.

    The tree learns from rows where ``learn`` holds.  A text is its lower-case words and an end;
    null and white-space texts are an end alone.  Unseen words count as a tenth of one sight.
    Contexts and successors are word sequences seen at least ``least_count`` times, at any size.
    """
    spark = docs.sparkSession
    at, name = scratch_dir(spark, "tree"), f"text_{uuid.uuid4().hex}"
    names = [f"{name}_slices", f"{name}_known"]
    try:
        _deal(_slices(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), learn.alias("_learn")), F.col("_learn")),
              "slice", f"{at}/slices", names[0])
        _score(spark.table(names[0]), names[1], least_count, depth, at).write.parquet(f"{at}/scores")
    finally:
        for made in names:  # their files stay
            spark.sql(f"DROP TABLE IF EXISTS {made}")
    return spark.read.parquet(f"{at}/scores")
