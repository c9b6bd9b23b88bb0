"""Marts updated by change equal rebuilt ones, after loads, stops and later writes."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from stockyard import queries
from stockyard.plans import jobs, loads, marts, refresh
from stockyard.plans.store import ROW_KEYS, TableStore
from stockyard.schemas import PRICE_COLUMNS
from stockyard.sources.tables import Tables
from tests.compare import rows_of


def rebuilt(store):
    """All models over the store's tables, made anew."""
    read = store.read
    enriched = marts.prices_enriched(read("stock_prices"), read("dim_metadata"))
    performance = marts.daily_performance(enriched)
    return {"prices_enriched": enriched, "daily_performance": performance,
            "sector_volume_summary": marts.sector_volume_summary(enriched),
            "fundamental_metrics": marts.fundamental_metrics(read("fundamentals"), read("dim_metadata")),
            "macro_stock_context": marts.macro_stock_context(performance, read("macros")),
            "sentiment_vs_returns": marts.sentiment_vs_returns(read("news_sentiment"), performance)}


def keyed(frame, name):
    keys = ROW_KEYS[name]
    return {tuple(r[k] for k in keys): tuple(round(v, 8) if isinstance(v, float) else v for v in r) for r in frame.collect()}


def built(spark, folder, root):
    t = Tables(spark, folder)
    store = TableStore(spark, root)
    jobs.seed_from(store, t, list(queries.ALL_TABLES))
    jobs.build_marts(store)
    refresh.track_changes(store)
    return t, store


def revise(t, store):
    """Other closes and volumes for two symbols, a new symbol, and profiles for it and one that had none."""
    known = t.dim_metadata.select("symbol")
    bare = t.stock_prices.join(known, "symbol", "left_anti").agg(F.min("symbol")).first()[0]
    some = [r[0] for r in t.stock_prices.select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    bars = t.stock_prices.where(F.col("symbol").isin(some)).dropDuplicates(["symbol", "date"])
    changed = bars.where("day(date) = 7").withColumn("close_price", (F.col("close_price") + 1).cast("decimal(12,4)"))
    new = bars.where(F.col("symbol") == some[0]).withColumn("symbol", F.lit("NEW1"))
    profiles = store.spark.createDataFrame([(s, "Made-up name", "TECHNOLOGY") for s in ("NEW1", bare) if s], "symbol string, company_name string, sector string")
    loads.load_dim_metadata(store, store.freeze("profiles", profiles))
    loads.load_stock_prices(store, store.freeze("bars", changed.unionByName(new).select(*PRICE_COLUMNS)), "replace")


def test_update_equals_rebuild(spark, scratch, odd_dir):
    t, store = built(spark, odd_dir, scratch)
    before = {n: keyed(store.read(n), n) for n in refresh.MARTS}
    revise(t, store)
    found = rows_of(refresh.refresh_changed_marts(store).collect())
    expected = []
    for name, frame in rebuilt(store).items():
        after = keyed(frame, name)
        assert keyed(store.read(name), name) == after, name
        for key in (before[name].keys() | after.keys() if name in before else ()):
            old, new = before[name].get(key), after.get(key)
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                expected.append((name, key[0], key[1], key[2] if len(key) > 2 else None, change))
    assert found == rows_of(expected) and len(expected) > 100
    assert refresh.refresh_changed_marts(store).count() == 0
    # Writes of another kind take the changed rows along.
    kept = keyed(store.read("daily_performance"), "daily_performance")
    jobs.rebuild_symbols(store, spark.createDataFrame([("NEW1",)], "symbol string"))
    assert keyed(store.read("daily_performance"), "daily_performance") == kept
    assert not store._change_notes("daily_performance")[1]


def test_update_after_a_stop(spark, scratch, odd_dir, monkeypatch):
    t, store = built(spark, odd_dir, scratch)
    revise(t, store)
    write, calls = store.change_rows, []

    def stopping(at, name, rows):
        calls.append(name)
        if len(calls) == at:
            raise KeyboardInterrupt
        write(name, rows)

    for at in (2, 6):
        calls.clear()
        monkeypatch.setattr(store, "change_rows", partial(stopping, at))
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_changed_marts(store)
    monkeypatch.undo()
    refresh.refresh_changed_marts(store)
    for name, frame in rebuilt(store).items():
        assert keyed(store.read(name), name) == keyed(frame, name), name


def test_rows_before_the_first_change_are_not_compared(spark, scratch, odd_dir, monkeypatch):
    _, store = built(spark, odd_dir, scratch)
    symbol = store.read("stock_prices").groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()[0]
    last = store.read("prices_enriched").where(F.col("symbol") == symbol).orderBy(F.desc("date")).limit(1)
    bar = last.select(*PRICE_COLUMNS).withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)) + 1)
    loads.load_stock_prices(store, store.freeze("bars", bar), "replace")
    compared, compare = [], refresh.differing_rows
    monkeypatch.setattr(refresh, "differing_rows", lambda stored, fresh, keys: compared.append(stored.count()) or compare(stored, fresh, keys))
    refresh.refresh_changed_marts(store)
    assert compared[:2] == [2, 2]  # the changed bar and the one before
