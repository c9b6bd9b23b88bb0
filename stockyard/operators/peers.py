"""The symbols whose daily returns move most alike.

All symbols are compared with all others, in blocks: a task takes two blocks of series, whose
length the trading calendar bounds, and finds their correlations both ways by matrix products over
some hundred series at a time.  It returns only the best partners of each symbol, so no list of all
pairs comes about.  A series is sent once to each other block.  There are as many blocks as keep
the tasks busy, and more only once a block would no longer fit in a task, so what is sent grows
with the input and not with its square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Symbols in a block, on average and at most; blocks at least; series multiplied at a time.
BLOCK = 8000
FEWEST_BLOCKS = 12
STEP = 500


def _matrices(series: pd.DataFrame, calendar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which days each series has, and its returns on them (0 elsewhere)."""
    has, moves = np.zeros((len(series), len(calendar))), np.zeros((len(series), len(calendar)))
    for row, (days, values) in enumerate(zip(series["days"], series["moves"])):
        at = np.searchsorted(calendar, days)
        has[row, at], moves[row, at] = 1, values
    return has, moves


def _first_places(alike: np.ndarray, usable: np.ndarray, peers: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``peers`` best usable places of each row; of equal ones the first count."""
    order = np.where(usable, -np.round(alike, 6), np.inf)
    last = np.partition(order, min(peers, order.shape[1]) - 1)[:, [min(peers, order.shape[1]) - 1]]
    row, column = np.nonzero(usable & (order <= last))
    sort = np.lexsort((column, order[row, column], row))
    row, column = row[sort], column[sort]
    first = np.arange(len(row)) - np.searchsorted(row, row) < peers
    return row[first], column[first]


def _best_partners(series: pd.DataFrame, peers: int, least_days: int) -> pd.DataFrame:
    """The best partners in the other of two blocks of each series, or in its own if there is one block."""
    series = series.sort_values("symbol")
    calendar = np.unique(np.concatenate(series["days"].to_numpy()))
    steps = lambda block: [block.iloc[n:n + STEP] for n in range(0, len(block), STEP)]
    blocks = [steps(block) for _, block in series.groupby("own")]
    alone = series["a"].iloc[0] == series["b"].iloc[0]
    found = []
    for n, left in enumerate(blocks[0]):
        has_a, a = _matrices(left, calendar)
        for right in blocks[0][n:] if alone else blocks[1] if len(blocks) > 1 else []:
            has_b, b = _matrices(right, calendar)
            days, sum_a, sum_b = has_a @ has_b.T, a @ has_b.T, has_a @ b.T
            square_a, square_b = days * (a ** 2 @ has_b.T), days * (has_a @ (b ** 2).T)
            spread_a, spread_b = square_a - sum_a ** 2, square_b - sum_b ** 2
            one, other = left["symbol"].to_numpy(), right["symbol"].to_numpy()
            usable = ((days >= least_days) & (spread_a > 1e-12 * square_a) & (spread_b > 1e-12 * square_b)
                      & (one[:, None] != other[None, :]))
            alike = (days * (a @ b.T) - sum_a * sum_b) / np.sqrt(np.where(usable, spread_a, 1)) / np.sqrt(np.where(usable, spread_b, 1))
            row, column = _first_places(alike, usable, peers)
            found.append((one[row], other[column], days[row, column], alike[row, column]))
            if left is not right:
                column, row = _first_places(alike.T, usable.T, peers)
                found.append((other[column], one[row], days[row, column], alike[row, column]))
    names = ["symbol", "peer", "common_days", "correlation"]
    best = pd.DataFrame({name: np.concatenate(part) for name, part in zip(names, zip(*found))} if found else {}, columns=names)
    best = best.assign(place=-best["correlation"].astype(float).round(6)).sort_values(["symbol", "place", "peer"])
    return best.groupby("symbol").head(peers)[names].astype({"common_days": "int64"})


def paired_blocks(series: DataFrame, symbols: int, block: int = BLOCK) -> DataFrame:
    """Each series once for every two blocks ``a`` and ``b`` of which one is its ``own``."""
    blocks = max(-(-symbols // block), FEWEST_BLOCKS)
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return series.select("*", own.alias("own"), other.alias("_other")).select(
        *series.columns, "own", F.least("own", "_other").alias("a"), F.greatest("own", "_other").alias("b"))


def peer_correlations(enriched: DataFrame, peers: int = 5, least_days: int = 60, block: int = BLOCK) -> DataFrame:
    """Up to ``peers`` closest peers of each symbol by the correlation of daily returns over common days.

    Symbols with fewer than ``least_days`` days in common, or of which one never changes on them,
    are no peers.  Correlations equal to six places are tied; the smaller peer goes first.
    """
    moves = enriched.where("daily_return is not null").select(
        "symbol", F.struct(F.unix_date("date").alias("day"), (F.col("daily_return") * 1000000).cast("double").alias("move")).alias("_m"))
    series = moves.groupBy("symbol").agg(F.collect_list("_m").alias("_m")).select(
        "symbol", F.col("_m.day").alias("days"), F.col("_m.move").alias("moves"))
    pairs = paired_blocks(series, enriched.agg(F.count_distinct("symbol")).first()[0], block)
    best = pairs.groupBy("a", "b").applyInPandas(lambda both: _best_partners(both, peers, least_days),
                                                 "symbol string, peer string, common_days long, correlation double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.round("correlation", 6).desc(), "peer"))
    return best.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers).select(
        "symbol", "peer_rank", "peer", "common_days", "correlation")
