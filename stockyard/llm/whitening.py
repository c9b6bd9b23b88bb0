"""Whitening of vectors along their principal components.

Spark sums the vectors and then the products of their centred entries.  The covariance, a
square of the number of dimensions, is split by spectral divide and conquer: the polar factor
of the covariance less a shift projects on the components above the shift, the rest lies below,
and either part is split again.  Only parts that hold wanted components are followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import scratch_dir

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps (QDWH)."""
    x, low, one = a / max(np.linalg.norm(a), np.finfo(float).tiny), EPS, np.eye(len(a))
    for _ in range(20):
        root = np.sqrt(1 + (d := np.cbrt(4 * (1 - low**2) / low**4)))
        p = root + np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root), 0)) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        # The QR form of the step needs no inverse and stays stable for small singular values.
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        new, done = (new + new.T) / 2, np.linalg.norm(new - x) < 10 * EPS * len(a)
        x, low = new, min(low * (p + q * low**2) / (1 + r * low**2), 1 - EPS)
        if done:
            break
    return x


def top_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    scale = np.linalg.norm(a)

    def split(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        size, middle = len(part), np.trace(part) / max(len(part), 1)
        if wanted <= 0 or size == 0:
            return []
        if size == 1 or np.linalg.norm(part - middle * np.eye(size)) <= 4 * EPS * size * scale:
            return [(middle, basis[:, i]) for i in range(min(size, wanted))]
        # The mean lies strictly between the ends; a shift that hits an eigenvalue is moved a little.
        spread = np.linalg.norm(part - middle * np.eye(size)) / np.sqrt(size)
        for nudge in (0, 1e-3, -1e-3, 1e-2, -1e-2, 0.1, -0.1):
            above = (polar_factor(part - (middle + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
            rank = round(np.trace(above))
            if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-12 * size:
                break
        start = np.random.default_rng(0).standard_normal((size, rank))
        turn = np.linalg.qr(above @ np.linalg.qr(above @ start)[0], mode="complete")[0]
        new = turn.T @ part @ turn
        new = (new + new.T) / 2
        upper = split(new[:rank, :rank], basis @ turn[:, :rank], wanted)
        return upper + split(new[rank:, rank:], basis @ turn[:, rank:], wanted - len(upper))

    found = sorted(split(a, np.eye(len(a)), count), key=lambda x: -x[0])
    return np.array([e for e, _ in found]), np.array([v for _, v in found]).reshape(len(found), len(a)).T


def _matrix(vectors: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.asarray(vectors.flatten()).astype(kind).reshape(len(vectors), -1)


def _sum_rows(frame: DataFrame, width: int, rows_of, kind: type = np.float64) -> np.ndarray:
    """The sum over all batches of the matrix that ``rows_of`` makes of a batch's vectors.

    A task sends on one matrix; Spark adds them up entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = rows_of(_matrix(batch.column(0), np.int64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["row", "entries"])

    name = "bigint" if kind is np.int64 else "double"
    sums = (frame.mapInArrow(run, f"row int, entries array<{name}>").select("row", F.posexplode("entries").alias("column", "entry"))
            .groupBy("row", "column").agg(F.sum("entry").alias("entry")).toArrow())
    total = np.zeros((max(sums["row"].to_pylist(), default=-1) + 1, width), kind)
    total[np.asarray(sums["row"]), np.asarray(sums["column"])] = np.asarray(sums["entry"])
    return total


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def whiten(vectors: DataFrame, components: int = 4, step: float = 1 / 256, vector: str = "embedding",
           vec_id: str = "vec_id") -> DataFrame:
    """A row for each vector and each of the greatest ``components``, numbered from 1.

    Entries are first rounded down to whole ``step``s (``x``).  Mean and covariance are those of the
    distinct vectors that remain, so copies have no weight.  Columns: ``vec_id``, ``component``, ``n``
    (distinct vectors), ``deviation`` (squared distance of n * x from the sum of all, exact; null
    beyond 64 bits), ``whitened`` (unit variance over the distinct vectors), ``explained`` (the
    component's share of the variance) and ``identity_error`` (largest entry of the whitened
    vectors' covariance less the identity, measured over the distinct vectors).

    Vectors that are null, empty or hold null or non-finite entries give no rows, nor do those whose
    length isn't the most frequent one (of equals the greatest).  A component without variance has
    null in ``whitened``; there are no more components than dimensions.
    """
    spark, at = vectors.sparkSession, scratch_dir(vectors.sparkSession, "whitening")
    whole = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") / F.lit(step)).cast("long"))
    rows = vectors.where(usable(F.col(vector))).select(whole.alias("x"), F.col(vec_id).alias("vec_id"))
    kind = vectors.schema[vec_id].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    width = width["width"]
    rows = rows.where(F.size("x") == width)
    rows.select("x").distinct().write.parquet(f"{at}/distinct")
    fit = spark.read.parquet(f"{at}/distinct")

    n = fit.count()
    total = _sum_rows(fit, width, lambda x: x.sum(0, keepdims=True), np.int64)[0]
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _sum_rows(fit, width, products) / n
    values, axes = top_components(covariance, min(components, width))
    flat = values <= width * EPS * max(np.trace(covariance), 0)
    scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, values)))
    project = lambda x: (x - mean) @ axes * scale

    def checked(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), np.nan_to_num(project(x))])
        return white.T @ white

    moments = _sum_rows(fit, len(values) + 1, checked) / n
    white = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(white - np.diag((~flat).astype(float))).max())
    explained = values / np.trace(covariance) if np.trace(covariance) > 0 else np.zeros(len(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column(0), np.int64), len(values)
            away = n * x - total
            too_far = (away.astype(float)**2).sum(1) >= 2.0**63
            each = lambda a, **mask: pa.array(np.repeat(a, k), **({"mask": np.repeat(m, k)} if (m := mask.get("mask")) is not None else {}))
            white = project(x).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 each(np.full(len(x), n)), each((away**2).sum(1), mask=too_far), pa.array(white, mask=np.isnan(white)),
                 pa.array(np.tile(explained, len(x))), each(np.full(len(x), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
