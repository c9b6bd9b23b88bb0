"""Floating-point and approximate queries against exact computations."""

import math

import pytest

from stockyard import queries
from stockyard.reference_sql import ENRICHED
from tests.compare import duck

ASOF_SQL = "WITH " + ENRICHED + """,
rets AS (SELECT symbol, date, daily_return AS r FROM enriched),
obs AS (SELECT series_id, date, max(value) AS value FROM macros
        WHERE series_id IN ('FEDFUNDS', 'CPIAUCSL', 'T10Y2Y', 'UNRATE') GROUP BY series_id, date),
series AS (SELECT DISTINCT series_id FROM obs),
pairs AS (
  SELECT r.symbol, s.series_id, r.r,
    (SELECT o.value FROM obs o WHERE o.series_id = s.series_id AND o.date <= r.date
     ORDER BY o.date DESC LIMIT 1) AS v
  FROM rets r, series s)
SELECT symbol, series_id, count(*) FILTER (WHERE r IS NOT NULL AND v IS NOT NULL) AS pairs,
  corr(CASE WHEN v IS NOT NULL THEN r END, CASE WHEN r IS NOT NULL THEN v END) AS c
FROM pairs GROUP BY symbol, series_id
"""


def test_asof_correlation_matches_brute_force(spark, small_dir):
    got = {(r.symbol, r.series_id): (r.pairs, r.correlation)
           for r in queries.macro_asof_correlation(spark, small_dir).collect()}
    want = {(s, k): (n, c) for s, k, n, c in duck(small_dir).execute(ASOF_SQL).fetchall()}
    assert set(got) == set(want)
    for key, (n, c) in want.items():
        assert got[key][0] == n
        if got[key][1] is None:
            assert c is None or math.isnan(c) or n < 2
        else:
            assert math.isclose(got[key][1], c, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    enriched = queries.prices_enriched(spark, base)
    values = {}
    for r in enriched.where("daily_return IS NOT NULL").select("sector", "daily_return").collect():
        values.setdefault(r.sector, []).append(r.daily_return)
    for row in queries.return_quantiles_by_sector(spark, base).collect():
        vals = sorted(values[row.sector])
        n = len(vals)
        assert row.n == n
        for q, v in [(0.01, row.p01), (0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_distinct_estimates_within_tolerance(spark, small_dir):
    exact = {(s, m): (rows, u, src) for s, m, rows, u, src in duck(small_dir).execute("""
        SELECT symbol, date_trunc('month', date)::DATE, count(*), count(DISTINCT url),
          count(DISTINCT CASE WHEN source <> '' THEN source END)
        FROM news_sentiment GROUP BY ALL""").fetchall()}
    got = queries.news_reach_approx(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, u, src = exact[(r.symbol, r.month)]
        assert r.rows == rows
        for est, true in [(r.distinct_urls, u), (r.distinct_sources, src)]:
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)
