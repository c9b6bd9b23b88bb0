"""Indicators against brute-force computations over hand-built series."""

import math
from decimal import ROUND_HALF_UP, Decimal

from stockyard.operators import indicators
from stockyard.operators.bars import daily_bars
from tests.helpers import D, day, prices_df

ROWS = [
    ("AAA", 0, 10.0, 100), ("AAA", 1, 11.0, 100), ("AAA", 1, 12.0, 50),   # repeat: higher volume wins
    ("AAA", 3, None, 100), ("AAA", 4, 0.0, 100), ("AAA", 5, 13.0, 100),   # null and zero closes
    ("AAA", 6, 13.5, 100), ("AAA", 9, 12.25, 100),                         # a gap
    ("BBB", 2, 5.0, None), ("BBB", 2, 6.0, None),                          # tie on null volume
    ("BBB", 3, 5.5, 10), ("BBB", 3, 5.5, 10),                              # exact copies
] + [("CCC", i, 20 + (i * 7) % 5, 1000) for i in range(30)]


def bars_by_symbol(rows):
    best = {}
    for s, d, c, v in rows:
        key = (s, d)
        cand = (v if v is not None else -math.inf, c if c is not None else -math.inf)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, c)
    series = {}
    for (s, d), (_, c) in sorted(best.items()):
        series.setdefault(s, []).append((d, c))
    return series


def q(x, places):
    return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_daily_bars_pick_greatest_volume_then_close(spark):
    got = {(r.symbol, r.date): r.close_price for r in daily_bars(prices_df(spark, ROWS)).collect()}
    assert got[("AAA", day(1))] == D(11.0)
    assert got[("BBB", day(2))] == D(6.0)
    assert len([k for k in got if k[0] == "BBB"]) == 2


def test_daily_returns_brute_force(spark):
    got = {(r.symbol, r.date): r for r in indicators.daily_returns(prices_df(spark, ROWS)).collect()}
    for s, series in bars_by_symbol(ROWS).items():
        prev = None
        for i, (d, c) in enumerate(series):
            r = got[(s, day(d))]
            want = None
            if i > 0 and c is not None and prev not in (None, 0):
                want = q(D(c) / D(prev) - 1, 4)
            assert r.daily_return == want, (s, d)
            assert r.prev_close == (D(prev) if i > 0 else None)
            prev = c


def test_sma_brute_force(spark):
    got = {(r.symbol, r.date): r for r in indicators.sma(prices_df(spark, ROWS)).collect()}
    for s, series in bars_by_symbol(ROWS).items():
        for i, (d, _) in enumerate(series):
            for n, field in [(5, "sma5"), (20, "sma20")]:
                window = [c for _, c in series[max(0, i - n + 1): i + 1] if c is not None]
                want = float(sum(D(c) for c in window)) / len(window) if window else None
                assert getattr(got[(s, day(d))], field) == want


def test_volatility_brute_force(spark):
    got = {(r.symbol, r.date): r.volatility for r in indicators.volatility(prices_df(spark, ROWS)).collect()}
    for s, series in bars_by_symbol(ROWS).items():
        rets = [None]
        for i in range(1, len(series)):
            c, p = series[i][1], series[i - 1][1]
            rets.append(None if c is None or p in (None, 0) else float(D(c) / D(p) - 1))
        for i, (d, _) in enumerate(series):
            vals = [r for r in rets[max(0, i - 20): i + 1] if r is not None]
            v = got[(s, day(d))]
            if len(vals) < 2:
                assert v is None
            else:
                m = sum(vals) / len(vals)
                want = math.sqrt(sum((x - m) ** 2 for x in vals) / (len(vals) - 1))
                assert math.isclose(v, want, rel_tol=1e-9, abs_tol=1e-12)


def test_cumulative_return_null_and_zero_first_close(spark):
    rows = [("NUL", 0, None, 1), ("NUL", 1, 5.0, 1), ("ZER", 0, 0.0, 1), ("ZER", 1, 5.0, 1),
            ("OK", 0, 4.0, 1), ("OK", 1, 5.0, 1)]
    got = {(r.symbol, r.date): r.cumulative_return
           for r in indicators.cumulative_return(prices_df(spark, rows)).collect()}
    assert got[("NUL", day(1))] is None
    assert got[("ZER", day(1))] is None
    assert got[("OK", day(0))] == Decimal("0.0000")
    assert got[("OK", day(1))] == Decimal("0.2500")


def test_reference_spot_values(spark):
    """Spot values of a six-bar series with the usual rounding and frame rules."""
    closes = [273.08, 271.86, 271.01, 267.26, 262.36, 260.33]
    df = prices_df(spark, [("AAPL", i, c, 1) for i, c in enumerate(closes)])
    rets = [r.daily_return for r in indicators.daily_returns(df).orderBy("date").collect()]
    assert rets == [None, Decimal("-0.0045"), Decimal("-0.0031"), Decimal("-0.0138"),
                    Decimal("-0.0183"), Decimal("-0.0077")]
    cum = [r.cumulative_return for r in indicators.cumulative_return(df).orderBy("date").collect()]
    assert cum == [Decimal("0.0000"), Decimal("-0.0045"), Decimal("-0.0076"), Decimal("-0.0213"),
                   Decimal("-0.0393"), Decimal("-0.0467")]
    sma = indicators.sma(df).orderBy("date").collect()
    assert math.isclose(sma[2].sma5, 271.9833333333, rel_tol=1e-10)
    assert math.isclose(sma[5].sma5, 266.564, rel_tol=1e-12)
    assert math.isclose(sma[5].sma20, 267.65, rel_tol=1e-12)
    vol = indicators.volatility(df).orderBy("date").collect()
    assert vol[1].volatility is None
    assert math.isclose(vol[2].volatility, 0.0009481920, rel_tol=1e-6)
    assert math.isclose(vol[5].volatility, 0.0064402258, rel_tol=1e-6)
