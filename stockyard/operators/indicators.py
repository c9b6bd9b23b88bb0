"""Per-symbol time-series indicators over daily bars.

All windows are ``partitionBy('symbol').orderBy('date')`` with row frames:
"N days" means N stored bars, gaps are not filled and frames are partial at
the start of a series.  Every indicator of one spec shares a single exchange
and sort.  Ratios are exact decimal arithmetic rounded half away from zero;
means are an exact decimal sum divided by the count as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import exact_mean, ratio_change
from stockyard.operators.bars import daily_bars

def by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def trailing(rows: int):
    """This bar and the ``rows - 1`` bars before it."""
    return by_symbol().rowsBetween(-(rows - 1), Window.currentRow)


def moving_average(value: str, rows: int):
    frame = trailing(rows)
    return exact_mean(F.sum(value).over(frame), F.count(value).over(frame))


def rolling_stddev(value: str, rows: int):
    """Sample standard deviation over ``rows`` bars; null below two values."""
    frame = trailing(rows)
    return F.when(F.count(value).over(frame) >= 2,
                  F.stddev_samp(F.col(value).cast("double")).over(frame))


def first_close():
    """Close of the earliest bar, nulls not skipped."""
    return F.first("close_price", ignorenulls=False).over(
        by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def simple_return(close="close_price", previous="prev_close"):
    """Unrounded close / previous - 1 (exact decimal), null on a zero or null base."""
    return F.when(F.col(previous) != 0, F.col(close) / F.col(previous) - F.lit(1))


def sma(prices: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    bars = daily_bars(prices)
    return bars.select("symbol", "date", "close_price",
                       moving_average("close_price", short).alias(f"sma{short}"),
                       moving_average("close_price", long).alias(f"sma{long}"))


def daily_returns(prices: DataFrame, scale: int = 4) -> DataFrame:
    bars = daily_bars(prices)
    with_prev = bars.select("symbol", "date", "close_price",
                            F.lag("close_price").over(by_symbol()).alias("prev_close"))
    return with_prev.withColumn("daily_return",
                                ratio_change("close_price", "prev_close", scale))


def volatility(prices: DataFrame, rows: int = 21) -> DataFrame:
    bars = daily_bars(prices)
    rets = bars.select("symbol", "date", "close_price",
                       F.lag("close_price").over(by_symbol()).alias("prev_close"))
    rets = rets.withColumn("r", simple_return())
    return rets.select("symbol", "date", rolling_stddev("r", rows).alias("volatility"))


def cumulative_return(prices: DataFrame, scale: int = 4) -> DataFrame:
    bars = daily_bars(prices)
    with_first = bars.select("symbol", "date", "close_price",
                             first_close().alias("first_close"))
    return with_first.withColumn("cumulative_return",
                                 ratio_change("close_price", "first_close", scale))
