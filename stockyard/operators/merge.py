"""Keyed merges of a batch into a table, and high-water marks.

Large targets are never shuffled whole: the batch's keys (small, one day's
load) are used to find the stored rows they touch with a semi join, which
adaptive execution turns into a broadcast hash join when the keys are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def present_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct batch keys that already occur in the target."""
    batch_keys = batch.select(*keys).distinct()
    return target.select(*keys).join(batch_keys, keys, "left_semi").distinct()


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Existing rows win: the target unchanged plus batch rows of new keys.

    The batch must already hold one row per key.
    """
    return target.unionByName(new_keys_only(target, batch, keys))


def new_keys_only(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not in the target."""
    return batch.join(present_keys(target, batch, keys), keys, "left_anti")


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows win: every stored row of a batch key is replaced by the
    batch row (the batch must hold one row per key)."""
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def high_water_marks(prices: DataFrame) -> DataFrame:
    """Latest stored date and stored row count per symbol."""
    return prices.groupBy("symbol").agg(F.max("date").alias("max_date"),
                                        F.count(F.lit(1)).alias("rows"))


def new_rows_only(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """Batch rows strictly after their symbol's mark, or all rows of unseen symbols."""
    joined = batch.join(marks.select("symbol", "max_date"), "symbol", "left")
    return joined.where(F.col("max_date").isNull() | (F.col("date") > F.col("max_date"))).drop("max_date")
