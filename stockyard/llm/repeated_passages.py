"""Removal of passages that occur more than once, byte by byte.

A string of ``length`` bytes is repeated if it starts anywhere else in the corpus.  Each such
window belongs to the smallest hash of the ``ANCHOR``-byte strings in it, which is the same
wherever the window occurs, so consecutive windows with one anchor form a stretch.  Equal
stretches are repeated as a whole.  Of the others, those that share an anchor are sent to one
place, one of each kind, and compared window by window; all further ones are unique.  Where a
passage has very many different surroundings, these are too much for one place: the hashes of
their windows are then counted across all tasks.

Hashes and what is derived from them take about 80 times the bytes they stand for, so tasks make
them for a piece of a text at a time.  A stretch may end with its piece: its windows keep their
anchor, so each still meets its equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import text_slices
from stockyard.session import scratch_dir

ANCHOR = 64
SLICE_BYTES = 4 << 20
PIECES = 16  # of a slice
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _joined(h: np.ndarray, shift: int) -> np.ndarray:
    return _mixed(h[:-shift] * _ODD + h[shift:]) if len(h) > shift else h[:0]


def window_hashes(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``ANCHOR`` and of ``length`` bytes, by their start."""
    h, size = BYTES[raw], 1
    anchors = h
    while size * 2 <= length:
        h, size = _joined(h, size), size * 2
        anchors = h if size == ANCHOR else anchors
    return anchors, _joined(h, length - size) if size < length else h


def _pieces(raw: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where each piece begins, and its bytes; every string of ``length`` bytes is whole in one of them."""
    size = SLICE_BYTES // PIECES
    for at in range(0, max(len(raw) - length + 1, 1), size):
        yield at, raw[at:at + size + length - 1]


def stretches(raw: np.ndarray, starts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows inside one text with one anchor: ``first`` and ``last`` window, ``anchor``,
    ``whole`` (a hash of the stretch) and ``own``, if it repeats a window itself."""
    found = []
    for at, piece in _pieces(raw, length):
        part = _piece_stretches(piece, np.clip(starts - at, 0, len(piece)), length)
        found.append(part | {"first": part["first"] + at, "last": part["last"] + at})
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def _piece_stretches(raw: np.ndarray, starts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    anchors, windows = window_hashes(raw, length)
    none = {k: np.zeros(0, np.int64) for k in ("first", "last", "anchor", "whole")} | {"own": np.zeros(0, bool)}
    if not len(windows):
        return none
    span, low, size = length - ANCHOR + 1, anchors, 1
    while size * 2 <= span:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if size < span:
        low = np.minimum(low[:size - span], low[span - size:])
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(windows)]
    inside = np.arange(len(windows)) + length <= starts[1:][row]
    new = np.ones(len(windows), bool)
    new[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    run = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    upto = np.append(np.uint64(0), np.cumsum(_mixed(windows + _ODD)))
    whole = _mixed(upto[last + 1] - upto[first] + _mixed(windows[first]) + (last - first).astype(np.uint64) * _ODD)
    keyed = _mixed(windows + run.astype(np.uint64) * _ODD)
    order = np.argsort(keyed)
    twice = order[1:][keyed[order[1:]] == keyed[order[:-1]]]
    own = np.zeros(len(first), bool)
    own[run[twice]] = True
    use = inside[first]
    return {"first": first[use], "last": last[use], "anchor": low[first][use].view(np.int64),
            "whole": whole[use].view(np.int64), "own": own[use]}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """One slice after the other, each column as an Arrow value."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}


def _unpacked(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.asarray(row["starts"].values)
    return np.frombuffer(pa.decompress(row["body"].as_buffer(), int(starts[-1]), "zstd", asbytes=True), np.uint8), starts


def _ends(runs: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last windows of a list of runs."""
    return np.asarray(runs.values.field("first")), np.asarray(runs.values.field("last"))


def remove_repeated(docs: DataFrame, length: int = 200, text: str = "text", doc_id: str = "doc_id",
                    with_text: bool = False) -> DataFrame:
    """For each row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` of the bytes left, and these as ``kept`` if ``with_text`` (else null).

    Every byte inside a repeated window goes, in all its occurrences; overlapping ones count,
    and nothing matches across texts.  Null is the empty text; texts under ``length`` bytes stay.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    spark, at = docs.sparkSession, scratch_dir(docs.sparkSession, "passages")
    kind = docs.schema[doc_id].dataType
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in text_slices(batch, most=SLICE_BYTES)):
            texts = pc.fill_null(part.column(1), "")
            body = b"".join(texts.cast(pa.binary()).to_pylist())
            starts = np.append(0, np.cumsum(np.asarray(pc.binary_length(texts)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([part.column(0).to_pylist()], pa.list_(id_type)), pa.array([starts], pa.list_(pa.int64())),
                 pa.array([pa.compress(body, "zstd", asbytes=True)], pa.binary())], ["slice", "ids", "starts", "body"])
            number += 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = stretches(*_unpacked(row), length)
            number = np.full(len(found["first"]), row["slice"].as_py())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (number, *found.values()))], ["slice", *found])

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            raw, _ = _unpacked(row)
            anchor, (first, last) = np.asarray(row["wanted"].values.field("anchor")), _ends(row["wanted"])
            for k in range(0, len(first), 4096):
                some = slice(k, k + 4096)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[some]), pa.array(np.full(len(first[some]), row["slice"].as_py())), pa.array(first[some]),
                     pa.array([raw[a:b + length].tobytes() for a, b in zip(first[some], last[some])], pa.binary())],
                    ["anchor", "slice", "first", "body"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(rows: pa.Table) -> pa.RecordBatch:
            parts = rows["body"].to_pylist()
            sizes = np.array([len(p) for p in parts])
            ends = np.cumsum(sizes)
            h = np.concatenate([window_hashes(p, length)[1] for _, p in _pieces(np.frombuffer(b"".join(parts), np.uint8), length)])
            row = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)[:len(h)]
            place = np.flatnonzero(np.arange(len(h)) + length <= ends[row])
            h = h[place]
            order = np.argsort(h)
            h = h[order]
            same = np.append(False, h[1:] == h[:-1])
            same[:-1] |= same[1:]
            hit = np.sort(place[order[same]])
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
            begin, end = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
            owner = row[begin]
            shift = np.asarray(rows["first"])[owner] - (ends - sizes)[owner]
            return pa.RecordBatch.from_arrays([pa.array(np.asarray(rows["slice"])[owner]), pa.array(begin + shift),
                                               pa.array(end + shift)], ["slice", "first", "last"])

        held: list[pa.RecordBatch] = []
        most = SLICE_BYTES // PIECES
        for part in (part for batch in batches for part in text_slices(batch, 3, most)):
            held.append(part)  # in the order of anchors: what is complete can be compared
            rows = pa.Table.from_batches(held)
            anchor = np.asarray(rows["anchor"])
            if rows["body"].nbytes > most and anchor[0] != anchor[-1]:
                done = int(np.searchsorted(anchor, anchor[-1]))
                yield repeated(rows.slice(0, done))
                held = rows.slice(done).combine_chunks().to_batches()
        if held:
            yield repeated(pa.Table.from_batches(held))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            raw, _ = _unpacked(row)
            first, last = _ends(row["wanted"])
            change = np.zeros(len(raw) + 1, np.int8)  # these runs don't overlap
            change[first] += 1
            change[last + 1] -= 1
            wanted = np.cumsum(change, dtype=np.int8)
            for at, piece in _pieces(raw, length):
                _, h = window_hashes(piece, length)
                place = np.flatnonzero(wanted[at:at + len(h)])
                yield pa.RecordBatch.from_arrays([pa.array(h[place].view(np.int64)), pa.array(
                    np.full(len(place), row["slice"].as_py())), pa.array(place + at)], ["hash", "slice", "place"])

    def runs(rows: pa.Table) -> pa.Table:
        place = np.sort(np.asarray(rows["place"]))
        gap = np.flatnonzero(np.diff(place) > 1)
        first, last = place[np.append(0, gap + 1)], place[np.append(gap, len(place) - 1)]
        return pa.table([np.full(len(first), rows["slice"][0].as_py()), first, last], ["slice", "first", "last"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            raw, starts = _unpacked(row)
            change = np.zeros(len(raw) + 1, np.int32)
            if row["repeated"].is_valid:
                first, last = _ends(row["repeated"])
                np.add.at(change, first, 1)
                np.subtract.at(change, last + length, 1)
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            out = []
            for doc, a, b in zip(row["ids"].as_py(), starts[:-1], starts[1:]):
                lost = gone[a:b]
                kept = raw[a:b][~lost].tobytes()
                runs = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                out.append((doc, int(b - a), int(lost.sum()), runs, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                id_type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    table = kept(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(
        slices, f"slice bigint, ids array<{kind.simpleString()}>, starts array<bigint>, body binary"), "slices")
    found = kept(table.select("slice", "starts", "body").mapInArrow(
        cut, "slice bigint, first bigint, last bigint, anchor bigint, whole bigint, own boolean"), "stretches")
    # Most anchors occur once; the rest is a small part of all stretches.
    often = found.groupBy("anchor").agg(F.count("*").alias("times"), F.max("own").alias("own")).where("times > 1 or own")
    found = kept(found.join(often.select("anchor"), "anchor", "left_semi"), "found")
    kinds = kept(found.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.max("own").alias("own"), F.min(
        F.struct("slice", "first", "last")).alias("one")), "kinds")
    size = F.sum(F.col("one.last") - F.col("one.first") + length)
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), size.alias("size")).where("kinds > 1").select(
        "anchor", (F.col("size") > SLICE_BYTES).alias("large"))
    open_ = kept(kinds.join(shared, "anchor", "left").where("large is not null or (own and times = 1)").select(
        "anchor", "one.*", F.coalesce("large", F.lit(False)).alias("large")), "open")
    wanted = lambda which: table.select("slice", "starts", "body").join(
        open_.where(which).groupBy("slice").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("wanted")), "slice")
    windows = (wanted("not large").mapInArrow(bodies, "anchor bigint, slice bigint, first bigint, body binary")
               .repartition("anchor").sortWithinPartitions("anchor", "slice", "first")
               .mapInArrow(compare, "slice bigint, first bigint, last bigint"))
    if not open_.where("large").isEmpty():
        hashed = kept(wanted("large").mapInArrow(hashes, "hash bigint, slice bigint, place bigint"), "hashes")
        twice = hashed.groupBy("hash").count().where("count > 1").select("hash")
        windows = windows.unionByName(hashed.join(twice, "hash", "left_semi").groupBy(
            "slice", F.floor(F.col("place") / (SLICE_BYTES // PIECES))).applyInArrow(
            runs, "slice bigint, first bigint, last bigint"))
    copies = found.join(kinds.where("times > 1").select("anchor", "whole"), ["anchor", "whole"]).select("slice", "first", "last")
    repeated = windows.unionByName(copies).groupBy("slice").agg(F.collect_list(F.struct("first", "last")).alias("repeated"))
    return table.join(repeated, "slice", "left").mapInArrow(
        digest, f"doc_id {kind.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
