"""Closest peers against correlations of each two series in plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from stockyard.operators.peers import paired_blocks, peer_correlations
from stockyard.plans import marts
from stockyard.sources.tables import Tables


def test_peers_equal_all_pairs(spark, odd_dir):
    t = Tables(spark, odd_dir)
    enriched = marts.prices_enriched(t.stock_prices, t.dim_metadata)
    series = defaultdict(dict)
    for r in enriched.where("daily_return is not null").select("symbol", "date", "daily_return").collect():
        series[r.symbol][r.date] = float(r.daily_return)
    expected = {}
    for one, a in series.items():
        found = []
        for other, b in series.items():
            days = a.keys() & b.keys()
            x, y = [a[d] for d in days], [b[d] for d in days]
            if other != one and len(days) >= 60 and len(set(x)) > 1 and len(set(y)) > 1:
                r = np.corrcoef(x, y)[0, 1]
                found.append((-round(r, 6), other, len(days), r))
        for rank, (_, other, days, r) in enumerate(sorted(found)[:5], 1):
            expected[one, rank] = (other, days, pytest.approx(r, abs=1e-9))
    got = {(r.symbol, r.peer_rank): (r.peer, r.common_days, r.correlation) for r in peer_correlations(enriched, block=7).collect()}
    assert got == expected and got


def test_series_sent_grow_with_the_symbols_not_their_square(spark):
    sent = [paired_blocks(spark.range(n).selectExpr("concat('S', id) symbol"), n).count() for n in (600, 6000)]
    assert sent[1] == 10 * sent[0]
