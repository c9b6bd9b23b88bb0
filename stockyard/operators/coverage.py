"""Coverage of each price series: range, bars, gaps on weekdays and staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekdays_between(start, end) -> Column:
    """Number of Monday-to-Friday dates from ``start`` to ``end`` inclusive."""
    s, e = F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end
    n = F.datediff(e, s) + 1
    full, rem = F.floor(n / 7), n % 7
    dow = F.weekday(s)
    extra = (F.greatest(F.lit(0), F.least(dow + rem, F.lit(5)) - dow)
             + F.greatest(F.lit(0), F.least(dow + rem - 7, F.lit(5))))
    return F.when(n > 0, (full * 5 + extra).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """Per symbol: first and last stored bar, stored rows, distinct bar dates,
    weekdays inside the range without a bar, and how many weekdays the last
    bar lags the latest date of the whole table (0 for a current series)."""
    per_symbol = prices.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("date").alias("bars"),
        F.count_distinct(F.when(F.weekday("date") < 5, F.col("date"))).alias("_weekday_bars"))
    # A global aggregate is exactly one row, so broadcasting it is size-safe.
    latest = prices.agg(F.max("date").alias("_latest")).withColumn("_k", F.lit(1))
    joined = per_symbol.withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k").drop("_k")
    return joined.select(
        "symbol", "first_date", "last_date", "stored_rows", "bars",
        (weekdays_between("first_date", "last_date") - F.col("_weekday_bars")).alias("missing_weekdays"),
        (weekdays_between(F.date_add("last_date", 1), "_latest")).alias("weekdays_behind"))
