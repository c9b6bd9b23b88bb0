"""One row per key from tables whose keys are not enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import title_case


def daily_bars(prices: DataFrame) -> DataFrame:
    """One bar per (symbol, date).

    Among repeated rows the one with the greatest volume wins, then the
    greatest close, nulls lowest; the remaining prices break any further tie
    so the choice never depends on row order.  Rows are dealt by symbol, whose
    bars the trading calendar bounds, so that windows over a symbol's bars
    need no further shuffle or sort.
    """
    best = F.max(F.struct("volume", "close_price", "open_price", "high", "low")).alias("b")
    return (prices.repartition("symbol").groupBy("symbol", "date").agg(best)
            .select("symbol", "date", "b.open_price", "b.high", "b.low",
                    "b.close_price", "b.volume"))


def profile_per_symbol(dim_metadata: DataFrame, titled: bool = True) -> DataFrame:
    """One profile per symbol: the smallest (company_name, sector), nulls last.

    With ``titled`` the sector label is title-cased for reporting.
    """
    key = F.struct(F.col("company_name").isNull().alias("n1"), F.col("company_name"),
                   F.col("sector").isNull().alias("n2"), F.col("sector"))
    picked = (dim_metadata.groupBy("symbol").agg(F.min(key).alias("p"))
              .select("symbol", F.col("p.company_name").alias("company_name"),
                      F.col("p.sector").alias("sector")))
    if titled:
        picked = picked.withColumn("sector", title_case("sector"))
    return picked


def latest_by(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (nulls lowest).

    Runs as a hash aggregate over a struct so partial aggregation happens
    before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in others])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others]))
