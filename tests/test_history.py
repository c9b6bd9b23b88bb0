"""Period bars, drawdowns and sector correlation against plain Python over small made-up series."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from stockyard import queries
from stockyard.operators import history
from stockyard.plans import marts
from stockyard.schemas import DIM_METADATA, STOCK_PRICES


def bars(spark, closes: dict[str, list], first=date(2024, 12, 20)):
    """A bar a day for each symbol, from a list of closes."""
    rows = [(s, first + timedelta(days=i), c, c, c, c, 10) for s, cs in closes.items()
            for i, c in enumerate(None if c is None else Decimal(c) for c in cs)]
    by_name = dict(zip(["symbol", "date", "open_price", "high", "low", "close_price", "volume"], range(7)))
    return spark.createDataFrame([tuple(r[by_name[f.name]] for f in STOCK_PRICES) for r in rows], STOCK_PRICES)


def plain_drawdown(closes, first=date(2024, 12, 20)):
    known = [(first + timedelta(days=i), Fraction(c)) for i, c in enumerate(closes) if c is not None and c > 0]
    if not known:
        return None, None, None, None
    falls = [(c / max(x for _, x in known[:i + 1]), d, i) for i, (d, c) in enumerate(known)]
    depth, trough, at = min(falls)
    if depth == 1:
        return 0, None, None, None
    peak = max(x for _, x in known[:at + 1])
    return (float(depth - 1), next(d for d, c in known if c == peak), trough,
            next((d for d, c in known[at + 1:] if c >= peak), None))


def test_drawdown_equals_plain_search(spark):
    rng = random.Random(5)
    closes = {f"R{k}": [rng.choice([None, 0, -1, *range(1, 9)]) for _ in range(30)] for k in range(25)}
    closes |= {"UP": [1, 2, 2, 3], "NONE": [None, 0], "ONE": [4], "EVEN": [4, 2, 4, 2, 4]}
    found = {r["symbol"]: r for r in history.max_drawdown(bars(spark, closes)).collect()}
    assert found.keys() == closes.keys()
    for symbol, series in closes.items():
        depth, *days = plain_drawdown(series)
        row = found[symbol]
        assert [row["peak_date"], row["trough_date"], row["recovery_date"]] == days, symbol
        assert row["max_drawdown"] is None if depth is None else float(row["max_drawdown"]) == pytest.approx(depth, abs=6e-7)


def test_period_bars(spark):
    # 20 December 2024 is a Friday; the week of 30 December spans two years.
    rows = history.period_bars(bars(spark, {"A": [None, 2, 4, 5, 6, 8, 10, 12, 9, 9, 3, 1, None, 7]})).collect()
    found = {(r["period"], r["period_start"]): r for r in rows}
    assert sum(r["trading_days"] for r in rows) == 4 * 14
    first = found["week", date(2024, 12, 16)]
    assert (first["open_price"], first["close_price"], first["period_return"]) == (2, 4, None)
    turn = found["week", date(2024, 12, 30)]
    assert (turn["open_price"], turn["high"], turn["low"], turn["close_price"], turn["volume"]) == (3, 7, 1, 7, 40)
    assert turn["period_return"] == Decimal("-0.222222")
    year = found["year", date(2025, 1, 1)]
    assert (year["open_price"], year["close_price"], year["trading_days"]) == (7, 7, 2)


def test_sector_correlation(spark):
    prices = bars(spark, {"A": [1, 2, 3, 5], "B": [4, 3, 5, 5], "LONE": [2, 3, 2, 4], "FLAT": [2, 2, 2, 2], "NEW": [1]})
    names = [f.name for f in DIM_METADATA]
    profiles = spark.createDataFrame([tuple({"symbol": s, "sector": x}.get(n) for n in names) for s, x in [
        ("A", "ENERGY"), ("B", "ENERGY"), ("FLAT", "MINES"), ("NEW", "SHOPS")]], DIM_METADATA)
    found = {r["symbol"]: r for r in marts.sector_return_correlation(marts.prices_enriched(prices, profiles)).collect()}
    assert found["LONE"]["correlation"] == pytest.approx(1) and found["LONE"]["sector"] is None
    assert found["FLAT"]["correlation"] is None and found["FLAT"]["pairs"] == 3
    assert found["NEW"]["correlation"] is None and found["NEW"]["pairs"] == 0
    a, b = [1, .5, .666667], [-.25, .666667, 0]
    mean = [(x + y) / 2 for x, y in zip(a, b)]
    dot = lambda x, y: sum((p - sum(x) / 3) * (q - sum(y) / 3) for p, q in zip(x, y))
    assert found["A"]["correlation"] == pytest.approx(dot(a, mean) / (dot(a, a) * dot(mean, mean)) ** .5)


def test_create_tables_lists_columns_and_keeps_rows(spark, small_dir):
    rows = queries.create_tables(spark, small_dir).collect()
    counts = {r["table_name"]: r["row_count"] for r in rows}
    assert len(counts) == 6 and counts["dim_date"] == 0
    assert counts["stock_prices"] == spark.read.parquet(f"{small_dir}/stock_prices.parquet").count()
    assert [r["column_name"] for r in sorted(rows, key=lambda r: r["position"]) if r["table_name"] == "dim_date"] == [
        "date", "day", "month", "year", "quarter", "day_of_week", "week_of_year"]
