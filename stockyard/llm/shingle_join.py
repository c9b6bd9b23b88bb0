"""Documents whose sets of word shingles overlap, found with a token-group matrix.

Similar documents are put in groups, and the matrix says which shingles occur in a group at
all.  A document can only be similar to a member of a group whose shingles cover enough of
its own, so only such groups are opened and their members compared.

Most documents have no similar one, which the ``SKETCH`` smallest shingle hashes of each show:
two sets with a Jaccard similarity of 0.75 share 24 of 32 on average, and less than 12 of
them once in some 700,000 such pairs.  Other similarities ask for another number of shared ones,
missed as rarely; where no number is safe, all documents go on.  Sets of no more shingles than that are compared by all
of them.  Only for documents with as many shared is the matrix made, from whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import text_slices, word_codes
from stockyard.llm.components import connected_components
from stockyard.session import scratch_dir

SKETCH, MISSED = 32, 1.5e-6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def surely_shared(least: int) -> int:
    """How many sketch hashes two sets share at a similarity of ``least`` percent, but for a chance of ``MISSED``."""
    chance, p = 0.0, least / 100
    for k in range(SKETCH):
        chance += comb(SKETCH, k) * p ** k * (1 - p) ** (SKETCH - k)
        if chance > MISSED:
            return k
    return SKETCH


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles, and where each text's begin."""
    codes, at, known = word_codes(texts)
    names = pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False)
    words, n = names[codes] if len(codes) else np.zeros(0, np.uint64), np.diff(at)
    count = np.where(n >= width, n - width + 1, (n > 0).astype(np.int64))
    row = np.repeat(np.arange(len(n)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(at[:-1], count)
    hashes = np.full(len(row), width, np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for k in range(width):
        part = np.where(k < np.minimum(n, width)[row], padded[start + k], np.uint64(k))
        hashes = _mixed(hashes * _ODD + part)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(n)))])


def sketches(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc``, ``n`` (size of the set), ``print`` (of the whole set) and ``tokens``, its smallest hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            hashes, at = shingle_sets(part.column(1), width)
            n, signed = np.diff(at), hashes.view(np.int64)
            upto = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (hashes, _mixed(hashes + _ODD))]
            prints = [f"{n_}:{a:x}:{b:x}" for n_, a, b in zip(n, *[u[at[1:]] - u[at[:-1]] for u in upto])]
            tokens = pa.array([signed[a:min(b, a + SKETCH)] for a, b in zip(at[:-1], at[1:])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), pa.array(prints), tokens],
                                             ["doc", "n", "print", "tokens"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, n bigint, print string, tokens array<bigint>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc`` and ``hashes``, its whole shingle set in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            hashes, at = shingle_sets(part.column(1), width)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
                pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)))], ["doc", "hashes"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, hashes array<bigint>")


def _verified(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole shingle sets are similar."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.asarray(x.values), np.asarray(y.values)
                both = 0
                if least * max(len(x), len(y)) <= 100 * min(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= least * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = sets.schema["doc"].dataType.simpleString()
    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("hashes").alias("y")), "b")
            .mapInArrow(similar, f"a {kind}, b {kind}"))


def _rare(token: DataFrame, needed: Column) -> DataFrame:
    """``doc``, ``n``, ``shared`` and ``rare``: of the tokens that others have too, their number and the rarest.

    ``token`` has a row for each token of a document of size ``n``.  Two documents that share
    ``needed`` of them share one here.  Documents with fewer shared tokens are left out.
    ``rare`` also names the first and last document with the token.
    """
    often = token.groupBy("token").agg(F.count("*").alias("docs"), F.min("doc").alias("low"), F.max("doc").alias("high"))
    held = F.sort_array(F.collect_list(F.struct("docs", "token", "low", "high")))
    return (token.join(often.where("docs > 1"), "token").groupBy("doc", "n").agg(held.alias("t"))
            .where(F.size("t") >= needed).select("doc", "n", F.size("t").alias("shared"), F.slice("t", F.lit(1), F.size("t") - needed + 1).alias("rare")))


def similar_documents(docs: DataFrame, width: int = 5, least: int = 75, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents link if their shingles' intersection is at least ``least`` percent of the union;
    a component is named by its smallest id.  Documents with the same set are one node.  Texts
    without words, null included, link with nothing.  Rows that repeat an id share its
    component; a null id is its own.
    """
    spark = docs.sparkSession
    at = scratch_dir(spark, "shingles")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    every = kept(sketches(docs, width), "sketches")
    full = every.where((F.col("n") > 0) & F.col("doc").isNotNull())
    same = kept(full.groupBy("print").agg(F.min("doc").alias("first"), F.min("n").alias("n"),
                                          F.min("tokens").alias("tokens")), "distinct")
    copies = full.select("doc", "print").join(same.select("print", "first"), "print").select(
        F.col("doc").alias("a"), F.col("first").alias("b"))

    # Sketches tell which documents may have a similar one; these are then known by whole sets.
    maybe, seen = same.select(F.col("first").alias("doc")), surely_shared(least)
    if seen:
        token = same.select(F.col("first").alias("doc"), "n", F.explode("tokens").alias("token"))
        often = token.groupBy("token").count().where("count > 1").select("token")
        maybe = kept(token.join(often, "token").groupBy("doc", "n").count().where(
            F.col("count") >= F.least(F.ceil(F.col("n") * least / 100), F.lit(seen))).select("doc"), "maybe")
    sets = kept(_sets(docs.join(maybe, "doc", "left_semi"), width).dropDuplicates(["doc"]), "sets")
    token = sets.select("doc", F.size("hashes").alias("n"), F.explode("hashes").alias("token"))
    index = kept(_rare(token, F.ceil(F.col("n") * least / 100).cast("int")), "index")

    # Groups: documents that are similar to the first or last one with the same rare token.
    stars = index.select(F.col("doc").alias("a"), F.explode(F.concat("rare.low", "rare.high")).alias("b"))
    linked = kept(_verified(stars.where("a != b").distinct(), sets, least), "stars")
    groups = kept(connected_components(linked), "groups")
    member = index.join(groups.select(F.col("id").alias("doc"), F.col("component").alias("of")), "doc", "left").withColumn(
        "of", F.coalesce("of", "doc"))
    # From a common token on, in order of rarity, two documents share no more than either has left.
    # Their sizes ask for a number of shared ones, so each has to have room for the other's size.
    room = (100 + least) * (F.col("shared") - F.col("pos")) - least * F.col("n")
    matrix = member.select("doc", "of", "n", "shared", F.posexplode("rare.token").alias("pos", "token")).select(
        "doc", "of", "token", (least * F.col("n")).alias("size"), room.alias("room"))
    # A token within one group says nothing new; of the others, each is a cell of the matrix.
    crossing = matrix.groupBy("token").agg(F.min("of").alias("x"), F.max("of").alias("y")).where("x != y").select("token")
    cells = kept(matrix.join(crossing, "token"), "cells")
    union = cells.groupBy("token", F.col("of").alias("group")).agg(F.max("room").alias("most"), F.min("size").alias("least"))
    opened = cells.join(union, "token").where("of != group and most >= size and room >= least").drop("of", "most", "least")
    other = cells.select("token", F.col("doc").alias("b"), F.col("of").alias("group"), F.col("size").alias("size_b"),
                         F.col("room").alias("room_b"))
    pairs = (opened.join(other, ["token", "group"]).where("doc > b and room >= size_b and room_b >= size")
             .select(F.col("doc").alias("a"), "b").distinct())
    more = kept(_verified(kept(pairs, "pairs"), sets, least), "more")

    parts = connected_components(copies.unionByName(linked).unionByName(more))
    return (every.join(parts, every["doc"] == parts["id"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))
