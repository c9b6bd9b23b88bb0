"""Research tables, load reconciliation and SQL reports against plain Python over the stored tables."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockyard import queries
from stockyard.operators import merge
from stockyard.plans import jobs, loads, reconcile, reports
from stockyard.plans.store import TableStore
from stockyard.sources import feeds
from stockyard.sources.tables import Tables

SERIES = ["FEDFUNDS", "CPIAUCSL", "T10Y2Y", "UNRATE"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    t = Tables(spark, f"{data_root}/{request.param}")
    t.folder = f"{data_root}/{request.param}"
    return t


def by_symbol(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.symbol].append(r)
    return found


def test_reconcile_loads(tables):
    stored = {"prices": tables.stock_prices, "filings": tables.fundamentals, "macro": tables.macros, "news": tables.news_sentiment}
    want = {}
    for feed, (batch, keys, value) in reconcile.delivered(tables.landed_files).items():
        held = defaultdict(set)
        for r in stored[feed].select(*keys, value).collect():
            held[tuple(r)[:-1]].add(r[-1])
        for r in batch.select(*keys, value).collect():
            key, count = tuple(r)[:-1], want.setdefault((feed, r[0]), [0, 0, 0, 0])
            count[0] += 1
            count[1] += key in held
            count[2] += key not in held
            count[3] += key in held and r[-1] not in held[key]
    got = {(r.feed, r.entity): list(r)[2:] for r in queries.reconcile_loads(tables.spark, tables.folder).collect()}
    assert got == want and any(c[3] for c in want.values())
    twice = {k: v.unionByName(v) for k, v in stored.items()}
    assert {(r.feed, r.entity): list(r)[2:] for r in reconcile.reconcile_loads(tables.landed_files, twice).collect()} == want


def test_own_reports(spark, small_dir, scratch):
    t, store = Tables(spark, small_dir), TableStore(spark, scratch)
    jobs.seed_from(store, t, ["stock_prices", "dim_metadata", "fundamentals", "macros", "news_sentiment"])
    text = "SELECT symbol, count(*) AS n FROM stg_stock_prices WHERE symbol <> :odd GROUP BY symbol ORDER BY n, symbol DESC"
    found = reports.run_reports(store, f"{scratch}/csv", {"by_bars": text}, {"odd": "x' OR '1' = '1"})["by_bars"].collect()
    assert len(found) == t.stock_prices.select("symbol").distinct().count()
    assert [(r.symbol, int(r.n)) for r in spark.read.option("header", True).csv(f"{scratch}/csv/by_bars").collect()] == [tuple(r) for r in found]
    activity = {r.symbol: r for r in queries.custom_reports(spark, small_dir).collect()}
    year = t.stock_prices.where("year(date) = 2025").collect()
    assert sum(r.bars for r in activity.values()) == len(year)
    assert activity[year[0].symbol].headlines == t.news_sentiment.where((F.col("symbol") == year[0].symbol) & (F.year("date") == 2025)).count()


def test_replay_of_revised_symbols(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    got = queries.replay_revised_symbols(spark, small_dir)
    batch = jobs.snapshot_bars(t.landed_files, jobs.newest_documents(t.landed_files)).rows
    revised = jobs.revised_symbols(batch, t.stock_prices)
    want = merge.replace_by_key(t.stock_prices, batch.join(revised, "symbol", "left_semi"), ["symbol", "date"])
    assert revised.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    store = TableStore(spark, scratch)
    jobs.seed_from(store, t, ["stock_prices", "dim_metadata"])
    jobs.replay_revised_symbols(store, t.landed_files, ["no such symbol"])
    assert [r.symbol for r in store.read("replay_missing").collect()] == ["no such symbol"]
    assert store.read("stock_prices").exceptAll(t.stock_prices).isEmpty()


def test_text_after_the_json_spoils_any_document(spark, small_dir):
    landed = Tables(spark, small_dir).landed_files
    spoilt = landed.where(F.json_object_keys("body").isNotNull()).withColumn("body", F.concat("body", F.lit(" x")))
    parsed = [feeds.parse_prices(spoilt).rows, feeds.parse_profiles(spoilt).rows, feeds.parse_company_facts(spoilt).rows,
              feeds.parse_macro_series(spoilt).rows, feeds.parse_news(spoilt), feeds.filing_census(spoilt),
              feeds.headline_counts(spoilt), feeds.macro_observation_counts(spoilt)]
    assert all(p.isEmpty() for p in parsed)
    assert {r.status for r in feeds.classify_payloads(spoilt).select("status").distinct().collect()} == {"unreadable"}


def test_null_keys_stop_the_whole_price_load(spark, scratch, monkeypatch):
    bar = {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}
    body = json.dumps({"Meta Data": {}, "Time Series (Daily)": {"2026-01-05": bar}})
    landed = spark.createDataFrame([("prices", "A/A_2026-01-05.json", dt.datetime(2026, 1, 5), body)],
                                   "feed string, path string, fetched_at timestamp, body string")
    store, whole = TableStore(spark, scratch), jobs.landed_price_batch
    monkeypatch.setattr(jobs, "new_rows_only", lambda batch, marks: batch.unionByName(batch.withColumn("date", F.lit(None).cast("date"))))
    with pytest.raises(loads.BatchRejected):
        jobs.ingest_prices(store, landed)
    assert store.read("stock_prices").isEmpty() and store.read("dim_date").isEmpty()
