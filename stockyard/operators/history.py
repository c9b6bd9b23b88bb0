"""Long-range views of each symbol's daily bars: period bars and drawdowns.

All steps group and order within a symbol, so they reuse the one shuffle that
``daily_bars`` makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import ratio_change
from stockyard.operators.bars import daily_bars
from stockyard.operators.indicators import by_symbol

PERIODS = ("week", "month", "quarter", "year")


def period_bars(prices: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """One bar per symbol, period and start of period, with the return since the bar before.

    Weeks start on Monday.  Nulls are passed over: the open is the first known
    one, the close the last.  Periods without a daily bar have no row.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in periods])
    known = lambda c: F.when(F.col(c).isNotNull(), F.col("date"))
    rolled = (daily_bars(prices).select("*", F.explode(starts).alias("p")).select("*", "p.*")
              .groupBy("symbol", "period", "period_start")
              .agg(F.min_by("open_price", known("open_price")).alias("open_price"),
                   F.max("high").alias("high"), F.min("low").alias("low"),
                   F.max_by("close_price", known("close_price")).alias("close_price"),
                   F.sum("volume").alias("volume"), F.count("*").alias("trading_days")))
    series = Window.partitionBy("symbol", "period").orderBy("period_start")
    return (rolled.withColumn("_before", F.lag("close_price").over(series))
            .withColumn("period_return", ratio_change("close_price", "_before", 6)).drop("_before"))


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Each symbol's deepest fall of the close from its peak so far.

    Closes that are null, zero or negative are no prices and are passed over.
    A bar at or above all closes before it begins a spell; the deepest fall
    within a spell ends, if at all, where the next one begins.  A series that
    never falls has a drawdown of 0 and no dates.
    """
    close = F.col("close")
    upto = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = daily_bars(prices).select("symbol", "date", F.when(F.col("close_price") > 0, F.col("close_price")).alias("close"))
    top = F.max(F.when(close.isNotNull(), F.struct("close", (-F.unix_date("date")).alias("day")))).over(upto)
    at_top = close == F.col("top.close")
    spells = bars.withColumn("top", top).withColumn("spell", F.count(F.when(at_top, 1)).over(upto))
    # 26 decimal places tell any two quotients of prices apart.
    depth = close.cast("decimal(26,18)") / F.col("top.close")
    lows = spells.groupBy("symbol", "spell").agg(
        F.min(F.when(at_top, F.col("date"))).alias("start"),
        F.min(F.when(close.isNotNull(), F.struct(depth.alias("depth"), "date", F.col("top.day").alias("day")))).alias("low"))
    ends = lows.withColumn("end", F.lead("start").over(Window.partitionBy("symbol").orderBy("spell")))
    worst = ends.groupBy("symbol").agg(F.min(F.when(
        F.col("low").isNotNull(), F.struct("low.depth", "low.date", "low.day", "end"))).alias("w"))
    fell = lambda value: F.when(F.col("w.depth") < 1, value)
    return worst.select(
        "symbol", F.round(F.col("w.depth") - 1, 6).cast("decimal(20,6)").alias("max_drawdown"),
        fell(F.date_from_unix_date(-F.col("w.day"))).alias("peak_date"),
        fell(F.col("w.date")).alias("trough_date"), fell(F.col("w.end")).alias("recovery_date"))
