"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``edges`` (``a``, ``b``).

    Each round links the larger neighbours of a node to its smallest neighbour, then each node
    to the smallest one it knows, until nothing changes; the number of rounds grows with the
    logarithm of a component's length.  A row never holds a node's neighbours, so a node with
    very many is no load on one task beyond its rows.  Null ends and loops are ignored.
    """
    spark = edges.sparkSession
    at, step = scratch_dir(spark, "components"), 0

    def kept(frame: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        frame.write.parquet(f"{at}/{step}")
        return spark.read.parquet(f"{at}/{step}")

    a, b = F.col("a"), F.col("b")
    downward = lambda e: e.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    now, before = kept(downward(edges)), None
    while True:
        both = now.unionByName(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
        now = downward(large)
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        small = now.join(least, "a").select(b.alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
        now = kept(downward(small))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(a.alias("id"), b.alias("component")).unionByName(
        now.select(b.alias("id"), b.alias("component")).distinct())
