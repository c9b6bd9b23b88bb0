"""End-to-end jobs over the small tables: reruns, incremental refresh, backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.plans import jobs, marts
from stockyard.plans.store import TableStore
from stockyard.schemas import LANDED_FILES
from stockyard.sources.feeds import parse_prices
from stockyard.sources.landed import latest_snapshots
from stockyard.sources.tables import Tables
from tests.compare import rows_of
from tests.helpers import day, prices_df


def as_rows(df):
    return rows_of(df.collect())


def replayed_keys(landed):
    """The keys of the bars in each symbol's newest usable price document."""
    chosen = latest_snapshots(landed).select(F.col("price_path").alias("path"), F.col("price_fetched_at").alias("fetched_at"))
    return parse_prices(landed).rows.join(chosen, ["path", "fetched_at"]).select("symbol", "date").distinct()


@pytest.fixture()
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_ingest_prices_rerun_adds_nothing(spark, scratch, tables):
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata"])
    first = as_rows(jobs.ingest_prices(store, tables.landed_files))
    second = as_rows(jobs.ingest_prices(store, tables.landed_files))
    assert first == second
    assert sum(first.values()) > tables.stock_prices.count()


def test_refresh_equals_full_rebuild(spark, scratch, tables):
    store = TableStore(spark, scratch)
    cut = F.lit("2025-10-01").cast("date")
    before = tables.stock_prices.where(F.col("date") < cut)
    jobs.refresh_daily_performance(store, marts.prices_enriched(before, tables.dim_metadata))
    jobs.refresh_daily_performance(store, marts.prices_enriched(tables.stock_prices, tables.dim_metadata))
    full = marts.daily_performance(marts.prices_enriched(tables.stock_prices, tables.dim_metadata))
    assert as_rows(store.read("daily_performance").select(*full.columns)) == as_rows(full)


def test_backfill_equals_daily_ingest_then_rebuild(spark, scratch, tables):
    store = TableStore(spark, scratch + "/a")
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata"])
    got = as_rows(jobs.backfill_by_fetch_day(store, tables.landed_files))
    rebuilt = marts.daily_performance(marts.prices_enriched(store.read("stock_prices"),
                                                            store.read("dim_metadata")))
    assert got == as_rows(rebuilt)
    again = as_rows(jobs.backfill_by_fetch_day(store, tables.landed_files))
    assert again == got


def test_replay_replaces_keys_and_is_idempotent(spark, scratch, tables):
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata"])
    once = as_rows(jobs.replay_prices(store, tables.landed_files))
    twice = as_rows(jobs.replay_prices(store, tables.landed_files))
    assert once == twice
    batch = store.read("stock_prices").join(replayed_keys(tables.landed_files), ["symbol", "date"], "left_semi")
    assert batch.count() == replayed_keys(tables.landed_files).count()  # one row for each key


def test_daily_run_reports_every_check(spark, scratch, tables):
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata", "fundamentals", "macros",
                                   "news_sentiment"])
    report = jobs.daily_run(store, tables.landed_files, tables.lexicon).collect()
    assert len(report) == 61
    assert {r.severity for r in report} <= {"warn", "error"}


def test_enriched_refresh_equals_rebuild(spark, scratch, tables):
    store = TableStore(spark, scratch)
    cut = F.lit("2025-06-01").cast("date")
    store.seed("stock_prices", tables.stock_prices.where(F.col("date") < cut))
    store.seed("dim_metadata", tables.dim_metadata)
    jobs.refresh_enriched(store)
    store.append("stock_prices", tables.stock_prices.where(F.col("date") >= cut))
    jobs.refresh_enriched(store)
    full = marts.prices_enriched(tables.stock_prices, tables.dim_metadata)
    assert as_rows(store.read("prices_enriched").select(*full.columns)) == as_rows(full)


def test_ingest_news_rerun_adds_nothing_and_keys_are_new_pairs(spark, scratch, tables):
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["news_sentiment"])
    first = jobs.ingest_news(store, tables.landed_files, tables.lexicon)
    once = as_rows(first)
    assert as_rows(jobs.ingest_news(store, tables.landed_files, tables.lexicon)) == once
    stored = tables.news_sentiment
    added = sum(once.values()) - stored.count()
    pairs = (jobs.scored_headlines(tables.landed_files, tables.lexicon).select("symbol", "url")
             .distinct().join(stored.select("symbol", "url"), ["symbol", "url"], "left_anti").count())
    assert added == pairs


def test_replay_rebuilds_touched_symbols_in_marts(spark, scratch, tables):
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata", "fundamentals", "macros",
                                   "news_sentiment"])
    jobs.build_marts(store)
    jobs.replay_prices(store, tables.landed_files)
    rebuilt = marts.daily_performance(marts.prices_enriched(store.read("stock_prices"),
                                                            store.read("dim_metadata")))
    got = store.read("daily_performance").select(*rebuilt.columns)
    assert as_rows(got) == as_rows(rebuilt)


def test_replay_of_chosen_symbols_leaves_the_others(spark, scratch, tables):
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata"])
    two = [r.symbol for r in replayed_keys(tables.landed_files).select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    others = ~F.col("symbol").isin(two)
    before = as_rows(tables.stock_prices)
    after = jobs.replay_prices(store, tables.landed_files, symbols=two)
    assert as_rows(after.where(others)) == as_rows(tables.stock_prices.where(others).select(*after.columns))
    assert as_rows(after) != before


def test_ingest_records_documents_without_data(spark, scratch, tables):
    landed = spark.createDataFrame([  # made up for the test
        ("prices", "AAA/AAA_2026-01-05.json", dt.datetime(2026, 1, 5), '{"Time Series (Daily)": {"2026-01'),
        ("macro", "fred/UNRATE_2026-01-05.json", dt.datetime(2026, 1, 5), '{"observations": ['),
        ("news", "AAA/AAA_2026-01-05.json", dt.datetime(2026, 1, 5), '{"articles": [{"ti')], LANDED_FILES)
    store = TableStore(spark, scratch)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata", "macros", "news_sentiment"])
    jobs.ingest_prices(store, landed)
    jobs.ingest_macros(store, landed)
    jobs.ingest_news(store, landed, tables.lexicon)
    assert {(r.feed, r.reason) for r in store.read("quarantine").collect()} == {
        (feed, "unreadable") for feed in ("prices", "macro", "news")}


def test_checks_during_the_write_equal_those_of_a_second_read(spark, scratch, odd_dir):
    """For new, rewritten and empty marts; the stored tables hold nulls and repeated rows."""
    store, tables = TableStore(spark, scratch), Tables(spark, odd_dir)
    jobs.seed_from(store, tables, ["stock_prices", "dim_metadata", "fundamentals", "macros"])
    store.seed("news_sentiment", tables.news_sentiment.where("false"))
    for _ in range(2):
        counted = {}
        jobs.build_marts(store, counted=counted)
        assert len(counted) == 4 and counted["sentiment_vs_returns"]["not_null symbol"] == 0
        known = as_rows(jobs.run_quality_report(store, counted))
        assert known == as_rows(jobs.run_quality_report(store)) and sum(known.values()) == 61


def test_refresh_leaves_old_rows_unshuffled(spark, scratch):
    """The ends of the stored series are sent to the model's rows, which are far more, not the other way round."""
    store, plans = TableStore(spark, scratch), []
    prices = prices_df(spark, [(f"S{s}", n, 10 + (s * n) % 7, 100) for s in range(20) for n in range(300)])
    store.seed("stock_prices", prices)
    store.seed("dim_metadata", spark.createDataFrame([], "symbol string, company_name string, sector string"))
    jobs.refresh_enriched(store)
    enriched = store.read("prices_enriched")
    jobs.refresh_daily_performance(store, enriched.where(F.col("date") < day(299)))
    freeze = store.freeze

    def watched(name, frame):
        if name == "mart_batch":
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return freeze(name, frame)

    store.freeze = watched
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        jobs.refresh_daily_performance(store, enriched)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert store.read("daily_performance").count() == 20 * 300
