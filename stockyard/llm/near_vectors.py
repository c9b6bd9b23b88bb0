"""Near-duplicate vectors by search in a robust-pruned flat graph.

Vectors go to the shards of their nearest centres, several each, so shards overlap.  Every
shard links its vectors to neighbours that no nearer neighbour stands in for, and the lists
that a vector got in its shards are united.  A search starts at a shard's medoid, follows the
nearest vectors seen, and widens to all that are in range.  Its finds are exact cosines; what
it misses is measured on a sample against all vectors, and too low a recall widens the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.session import scratch_dir

SHARD_ROWS = 500
PART_ROWS = 2000
MOST_CENTRES = 65_536
BEAM, DEGREE, NEAREST, FAR = 64, 24, 64, 8


def _matrix(column) -> np.ndarray:
    """Unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square is out of range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray, slack: float = 1.2) -> list[np.ndarray]:
    """For each row, near rows of which none is much nearer to another one chosen, and a few far ones."""
    n = len(x)
    apart = 1 - x @ x.T
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1)[:, :min(NEAREST, n - 1)]
    far = np.random.default_rng(n).integers(0, n, (n, FAR))
    distance, alive, rows = np.take_along_axis(apart, near, 1), np.ones(near.shape, bool), np.arange(n)
    chosen = [[*f[f != i]] for i, f in enumerate(far)]
    for _ in range(DEGREE):
        left = alive.any(1)
        if not left.any():
            break
        pick = near[rows, alive.argmax(1)]
        for i in np.flatnonzero(left):
            chosen[i].append(pick[i])
        alive &= (slack * apart[pick[:, None], near] > distance) & (near != pick[:, None])
    return [np.unique(np.array(c, np.int64)) for c in chosen]


def search(queries: np.ndarray, x: np.ndarray, linked: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and row with a cosine of at least ``least`` that the graph leads to."""
    shape = len(queries), len(x)
    cosine, done = np.full(shape, -2.0), np.zeros(shape, bool)
    fresh = np.zeros(shape, bool)
    fresh[:, int((x @ x.mean(0)).argmax())] = True
    while True:
        i, j = np.nonzero(fresh)
        if not len(i):
            break
        for a in range(0, len(i), 100_000):
            k = slice(a, a + 100_000)
            cosine[i[k], j[k]] = np.einsum("nd,nd->n", queries[i[k]], x[j[k]])
        beam = np.partition(cosine, -BEAM, axis=1)[:, -BEAM, None] if len(x) > BEAM else -2
        opened = (cosine > -2) & ~done & ((cosine >= beam) | (cosine >= least))
        done |= opened
        fresh = (opened.astype(np.float32) @ linked > 0) & (cosine == -2)
    return np.nonzero(cosine >= least)


def _build(rows: pa.Table) -> pa.Table:
    ids = np.asarray(rows["id"])
    lists = pruned_neighbours(_matrix(rows["vector"])) if len(ids) > 1 else [np.zeros(0, np.int64)]
    return pa.table([pa.array(ids), pa.array([ids[x] for x in lists], pa.list_(pa.int64()))], ["id", "near"])


def _find(least: float):
    def run(rows: pa.Table) -> pa.Table:
        """A row for each vector with finds: its links, and the smallest id that they lead to here."""
        asks = np.asarray(rows["asks"])
        base, queries = rows.filter(pa.array(~asks)), rows.filter(pa.array(asks))
        ids, own = np.asarray(base["id"]), np.asarray(queries["id"])
        if not len(ids) or not len(own):
            return pa.table([pa.array([], pa.int64())] * 3, ["a", "b", "links"])
        x, q, copies = _matrix(base["vector"]), _matrix(queries["vector"]), np.asarray(base["copies"])
        order = np.argsort(ids)
        near = base["near"].combine_chunks()
        owner, to = np.repeat(np.arange(len(ids)), np.diff(np.asarray(near.offsets))), np.asarray(near.flatten())
        at = order[np.minimum(np.searchsorted(ids, to, sorter=order), len(ids) - 1)]
        here = ids[at] == to
        linked = np.zeros((len(ids), len(ids)), np.float32)
        linked[owner[here], at[here]] = linked[at[here], owner[here]] = 1
        pairs = [search(q[k:k + 256], x, linked, least) for k in range(0, len(q), 256)]
        i = np.concatenate([p[0] + 256 * k for k, p in enumerate(pairs)])
        j = np.concatenate([p[1] for p in pairs])
        other = own[i] != ids[j]
        i, j = i[other], j[other]
        links = np.bincount(i, copies[j], len(own)).astype(np.int64)
        low, low_base, before = own.copy(), ids.copy(), None
        while before is None or (before != low).any():
            before = low.copy()
            np.minimum.at(low_base, j, low[i])
            np.minimum.at(low, i, low_base[j])
        used = np.unique(j)
        return pa.table([np.append(own, ids[used]), np.append(low, low_base[used]), np.append(links, np.zeros(len(used), np.int64))],
                        ["a", "b", "links"])
    return run


def _links(vectors: DataFrame, overlap: int, least: float, at: str) -> DataFrame:
    """``a``, ``b``, ``links``: parts of each vector's number of links, and edges that connect what they connect."""
    spark, total = vectors.sparkSession, vectors.count()
    step = max(SHARD_ROWS, total // MOST_CENTRES)
    # A bounded sample of centres, of which those close to another are dropped: a dense group has one.
    every = vectors.select("label", "size", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(step)).alias("h"))
    first = every.groupBy("label", "size").agg(F.min_by("vector", F.struct("h", "id")).alias("vector"))
    sample = every.where("h = 0").select("label", "size", "vector").unionByName(first.select("label", "size", "vector")).toArrow()
    centres: dict[tuple, np.ndarray] = {}
    for label, size in set(zip(sample["label"].to_pylist(), sample["size"].to_pylist())):
        rows = _matrix(sample.filter((pa.compute.field("label") == label) & (pa.compute.field("size") == size))["vector"])
        kept = [0]
        for k in range(1, len(rows)):
            if (rows[kept] @ rows[k]).max() < 0.8:
                kept.append(k)
        centres[label, size] = rows[kept]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()))
            for key in set(keys):
                part = batch.filter(pa.array([k == key for k in keys]))
                nearest = np.argsort(-(_matrix(part.column("vector")) @ centres[key].T), axis=1)[:, :overlap]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(nearest), pa.list_(pa.int64()))],
                                                 [*part.schema.names, "shards"])

    def kept_(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{at}/{overlap}-{name}")
        return spark.read.parquet(f"{at}/{overlap}-{name}")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    placed = kept_(vectors.mapInArrow(assign, f"{schema}, shards array<bigint>"), "placed")
    member = placed.select("id", "copies", "label", "size", "vector", F.explode("shards").alias("shard"))
    shard = ["label", "size", "shard"]
    # Large shards are built and searched in parts; a query goes to all parts of its shard.
    parts = kept_(member.groupBy(*shard).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")), "parts")
    base = member.join(parts, shard).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    near = (base.groupBy(*shard, "part").applyInArrow(_build, "id bigint, near array<bigint>")
            .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    asks = placed.withColumn("shard", F.get("shards", F.lit(0))).join(parts, shard).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    columns = ["id", "copies", *shard, "part", "vector"]
    both = base.join(near, "id").select(*columns, "near", F.lit(False).alias("asks")).unionByName(
        asks.select(*columns, F.array().cast("array<bigint>").alias("near"), F.lit(True).alias("asks")))
    return kept_(both.groupBy(*shard, "part").applyInArrow(_find(least), "a bigint, b bigint, links bigint"), "links")


def recall(vectors: DataFrame, links: DataFrame, least: float, sample: int = 200) -> float:
    """The share of true links that ``links`` has, for ``sample`` vectors compared with all."""
    chosen = vectors.orderBy(F.xxhash64("id", F.lit("recall"))).limit(sample).toArrow()
    if not chosen.num_rows:
        return 1.0
    ids, labels, sizes = (chosen[c].to_pylist() for c in ("id", "label", "size"))
    rows = {k: _matrix(chosen["vector"].slice(k, 1)) for k in range(len(ids))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, label, size, copies = (np.asarray(batch.column(c)) for c in ("id", "label", "size", "copies"))
            found = []
            for key in {*zip(labels, sizes)}:
                same = np.flatnonzero((label == key[0]) & (size == key[1]))
                if len(same):
                    x = _matrix(batch.column("vector").take(pa.array(same)))
                    for k in (k for k in rows if (labels[k], sizes[k]) == key):
                        hit = (x @ rows[k][0] >= least) & (own[same] != ids[k])
                        found.append((ids[k], int(copies[same][hit].sum())))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["id", "true"])

    true = vectors.mapInArrow(count, "id bigint, true bigint").groupBy("id").agg(F.sum("true").alias("true"))
    have = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    both = true.join(have, "id", "left").agg(F.sum("true"), F.sum(F.least("true", F.coalesce("links", F.lit(0))))).first()
    return (both[1] or 0) / both[0] if both[0] else 1.0


def near_vectors(table: DataFrame, least: float = 0.98, overlap: int = 4, least_recall: float = 0.98,
                 vector: str = "embedding", label: str = "label", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``table``.

    Vectors link if their labels are equal and their cosine is at least ``least``; a component
    is named by its smallest id, whose row is ``kept``.  Equal vectors are one node that counts
    as often as it has ids.  Null labels, ids and vectors, zero vectors and those with a null or
    non-finite component link with nothing.
    """
    spark, at = table.sparkSession, scratch_dir(table.sparkSession, "vectors")
    table = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
              & ~F.exists("vector", bad))
    good = table.where(usable)
    good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")).withColumn(
        "size", F.size("vector")).write.parquet(f"{at}/distinct")
    distinct = spark.read.parquet(f"{at}/distinct")
    while True:
        links = _links(distinct, overlap, least, at)
        if recall(distinct, links, least) >= least_recall or overlap >= 64:
            break
        overlap *= 2
    same = distinct.select("label", "vector", "id", "copies")
    copies = good.join(same, ["label", "vector"]).select("vec_id", "id", "copies")
    parts = connected_components(links.select("a", "b"))
    count = links.groupBy("a").agg(F.sum("links").alias("links"))
    known = copies.join(count, copies["id"] == count["a"], "left").select(
        "vec_id", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    known = known.join(parts.withColumnRenamed("id", "node"), F.col("id") == F.col("node"), "left").groupBy(
        F.col("vec_id").alias("_known")).agg(F.max("n").alias("n"), F.min(F.coalesce("component", "id")).alias("component"))
    whole = table.join(known, F.col("vec_id") == F.col("_known"), "left")
    return whole.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
