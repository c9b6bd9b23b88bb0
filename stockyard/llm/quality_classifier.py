"""A text quality classifier from positive and unlabelled examples.

Only texts that somebody trusts are labelled; the web texts beside them hold good and bad.
A linear model over the style of a text minimises the non-negative unbiased risk: the loss
of the positives, and that of the unlabelled as negatives less the part that the positives
among them cause, which the class prior gives and which never counts below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import text_slices, word_codes

# Bytes by kind: other, lower case, upper case, digit, blank, line end, stop, other marks.
KINDS = np.zeros(256, np.int64)
for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                  b"\n\r", b".,;:'\"?!-()", b"#*$%&|<>{}[]=+/\\_~^@`"), 1):
    KINDS[list(members)] = number
N_FEATURES = 8 ** 3 + 128 + 4


def style(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of byte kinds in threes and of ASCII
    characters, word length, the shares of distinct words and lines, and length.  An empty
    text is all zeros."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64)
    raw = np.frombuffer(b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8)
    row = np.repeat(np.arange(n), sizes)
    kinds = KINDS[raw]
    inside = row[2:] == row[:-2]
    threes = (row[2:] * 512 + kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:])[inside]
    plain = raw < 128
    out = np.zeros((n, N_FEATURES), np.float32)
    share = lambda index, width: np.sqrt(np.bincount(index, minlength=n * width).reshape(n, width) / np.maximum(sizes, 1)[:, None])
    out[:, :512] = share(threes, 512)
    out[:, 512:640] = share(row[plain] * 128 + raw[plain], 128)
    codes, at, known = word_codes(texts)
    words = np.diff(at)
    pairs = np.unique(np.repeat(np.arange(n), words) * max(len(known), 1) + codes) // max(len(known), 1)
    out[:, 640] = np.minimum(sizes / np.maximum(words, 1), 30) / 10 * (words > 0)
    out[:, 641] = np.bincount(pairs, minlength=n) / np.maximum(words, 1)
    lines = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(n), np.asarray(pc.list_value_length(lines)))
    codes = np.asarray(lines.flatten().dictionary_encode().indices).astype(np.int64)
    distinct = np.unique(owner * (len(codes) + 1) + codes) // (len(codes) + 1)
    out[:, 642] = np.bincount(distinct, minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1) * (sizes > 0)
    out[:, 643] = np.log1p(words) / 10
    return out


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        z = ((rows - self.mean) / self.scale).astype(np.float64) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                  rate: float = 0.02, decay: float = 1e-3) -> Model:
    """Fit by gradient steps.  While the negatives' estimated risk is below zero, which only an
    overfit model reaches, the steps undo it and leave the rest alone."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    w, b = np.zeros(p.shape[1], np.float32), 0.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) for x in (p, u))
        negative = -np.log1p(-np.minimum(su, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-7)).mean()
        from_p, from_u = -prior * sp / len(p), su / len(u)  # slopes of the negatives' risk
        if negative < 0:
            from_p, from_u = -from_p, -from_u
        else:
            from_p = from_p - prior * (1 - sp) / len(p)
        slope = np.append(from_p @ p + from_u @ u + decay * w, from_p.sum() + from_u.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), b - move[-1]
    return Model(mean, scale, w.astype(np.float64), float(b))


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample: int = 10_000,
        text: str = "text", doc_id: str = "doc_id") -> Model | None:
    """Learn from ``docs``, of which ``labels`` (``doc_id``, ``label``) calls some good (1) or bad (0).

    At most ``sample`` good and as many unlabelled documents are used, chosen by a hash of
    their id, alike in every run; the latter may be of any kind, and what ``labels`` says of
    them is ignored.  Without a ``prior`` it is the share of 1 among all labels.  None if
    there is no good document.
    """
    def choose(table: DataFrame) -> DataFrame:
        return table.select("id").where(F.col("id").isNotNull()).distinct().orderBy(F.xxhash64("id"), "id").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            rows = pa.array([row.tobytes() for row in style(part.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), rows], ["good", "style"])

    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    labels = labels.select(F.col("doc_id").alias("id"), "label")
    if prior is None:
        prior = labels.agg(F.avg(F.col("label").cast("double"))).first()[0]
    good = choose(docs.join(labels.where("label = 1"), "id", "left_semi"))
    chosen = good.withColumn("good", F.lit(True)).unionByName(choose(docs).withColumn("good", F.lit(False)))
    # At most twice the sample's number of ids is broadcast; the limit holds for repeated ids.
    found = (docs.join(F.broadcast(chosen), "id").select("good", "text")
             .mapInArrow(measure, "good boolean, style binary").limit(4 * sample).toArrow())
    rows = np.frombuffer(b"".join(found["style"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    is_good = np.array(found["good"].to_pylist(), bool)
    return minimise_risk(rows[is_good], rows[~is_good], prior) if is_good.any() else None


def score(docs: DataFrame, model: Model | None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, for each row; null scores like the empty text, and every
    text scores 0.5 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(
                model.score(style(part.column(1))) if model else np.full(len(part), 0.5))],
                                             ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double")
