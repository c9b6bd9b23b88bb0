"""Keyed loads: idempotency, conflict modes, marks, and constraint checks."""

import datetime as dt
from decimal import Decimal

import pytest

from stockyard.operators.merge import high_water_marks, new_rows_only
from stockyard.plans import loads
from stockyard.plans.store import TableStore
from stockyard.schemas import PRICE_COLUMNS
from tests.helpers import D, day, prices_df


def rows(df):
    return sorted(tuple(r) for r in df.select(*PRICE_COLUMNS).collect())


@pytest.fixture()
def store(spark, scratch):
    s = TableStore(spark, scratch)
    s.seed("stock_prices", prices_df(spark, [("AAA", 0, "0.0001", 1 << 40), ("AAA", 1, 3, 1),
                                              ("AAA", 1, 3, 1), ("BBB", 0, 10.0, 5)]))
    return s


def test_written_rows_keep_the_least_price_and_large_volumes(store, spark):
    kept = rows(store.read("stock_prices"))
    store.append("written", store.read("stock_prices"))
    assert rows(TableStore(spark, store.root).read("written")) == kept and len(kept) == 4
    assert kept[0][5:] == (D("0.0001"), 1 << 40)


def test_insert_if_absent_twice_equals_once(spark, store):
    batch = prices_df(spark, [("AAA", 1, 999.0, 9), ("AAA", 2, 152.0, 3), ("CCC", 0, 1.0, 1)])
    loads.load_stock_prices(store, batch, "ignore")
    once = rows(store.read("stock_prices"))
    loads.load_stock_prices(store, batch, "ignore")
    assert rows(store.read("stock_prices")) == once
    assert len(once) == 6
    assert ("AAA", day(1), D(3), D(3), D(3), D(3), 1) in once
    assert not any(r[1] == day(1) and r[5] == D(999) for r in once)


def test_replace_by_key_replaces_all_repeats_and_touches_only_batch_months(spark, store):
    batch = prices_df(spark, [("AAA", 1, 999.0, 9)])
    loads.load_stock_prices(store, batch, "replace")
    once = rows(store.read("stock_prices"))
    loads.load_stock_prices(store, batch, "replace")
    assert rows(store.read("stock_prices")) == once
    aaa1 = [r for r in once if r[0] == "AAA" and r[1] == day(1)]
    assert aaa1 == [("AAA", day(1), D(999), D(999), D(999), D(999), 9)]
    assert len(once) == 3


def test_high_water_marks_and_new_rows(spark):
    stored = prices_df(spark, [("AAA", 7, 1.0, 1), ("AAA", 8, 1.0, 1)])
    marks = high_water_marks(stored).collect()
    assert [(m.symbol, m.max_date, m.rows) for m in marks] == [("AAA", day(8), 2)]
    batch = prices_df(spark, [("AAA", 8, 2.0, 1), ("AAA", 9, 2.0, 1), ("AAA", 3, 2.0, 1),
                              ("NEW", 1, 3.0, 1)])
    kept = sorted((r.symbol, r.date) for r in new_rows_only(batch, high_water_marks(stored)).collect())
    assert kept == [("AAA", day(9)), ("NEW", day(1))]


def test_constraint_violations_list_every_orphan(spark):
    batch = prices_df(spark, [("AAA", 1, 1.0, 1), ("ZZZ", 1, 1.0, 1), ("ZZZ", 2, 1.0, 1)])
    profiles = spark.createDataFrame([("AAA",)], "symbol string")
    got = loads.constraint_violations(batch, profiles).collect()
    assert sorted((r.symbol, r.rule, r.column_name) for r in got) == [
        ("ZZZ", "foreign_key", "symbol"), ("ZZZ", "foreign_key", "symbol")]
    with pytest.raises(loads.BatchRejected):
        loads.require_valid(loads.constraint_violations(batch, profiles))


def test_latest_filings_tie_breaks(spark):
    from stockyard.schemas import FUNDAMENTALS
    d = dt.date(2025, 3, 31)
    facts = spark.createDataFrame([
        ("AAA", d, "10-Q", "revenue", Decimal("1"), "USD", dt.date(2025, 5, 1)),
        ("AAA", d, "10-K", "revenue", Decimal("2"), "USD", dt.date(2025, 6, 1)),
        ("AAA", d, "10-Q", "revenue", Decimal("3"), "USD", None),
        ("AAA", d, "10-Q", "net_income", Decimal("5"), "USD", None),
        ("AAA", d, "10-Q", "net_income", Decimal("4"), "USD", None),
    ], FUNDAMENTALS)
    got = {r.metric: (r.form_type, r.value) for r in loads.latest_filings(facts).collect()}
    assert got == {"revenue": ("10-K", Decimal("2.0000")), "net_income": ("10-Q", Decimal("5.0000"))}


def test_dim_date_load_twice_equals_once(spark, store):
    store.seed("dim_date", loads.calendar_of(store.read("stock_prices")))
    batch = prices_df(spark, [("AAA", 5, 1.0, 1), ("BBB", 5, 1.0, 1), ("AAA", 0, 1.0, 1)])
    loads.load_dim_date(store, batch)
    loads.load_dim_date(store, batch)
    dates = [r.date for r in store.read("dim_date").collect()]
    assert sorted(dates) == [day(0), day(1), day(5)]


def test_create_tables_only_when_absent(spark, scratch):
    from stockyard.plans.store import WAREHOUSE_TABLES, create_tables
    store = TableStore(spark, scratch)
    store.seed("stock_prices", prices_df(spark, [("AAA", 0, 1.0, 1)]))
    created = create_tables(store)
    assert created == [t for t in WAREHOUSE_TABLES if t != "stock_prices"]
    assert create_tables(store) == []
    assert store.read("fundamentals").count() == 0
    assert store.read("stock_prices").count() == 1


def test_export_reports_orders_sector_nulls_last(spark, scratch):
    from stockyard.plans import jobs
    from stockyard.schemas import DIM_METADATA
    store = TableStore(spark, scratch + "/t")
    store.seed("stock_prices", prices_df(spark, [("AAA", 0, 1.0, 1), ("ZZZ", 0, 2.0, 1), ("AAA", 1, 1.5, 1)]))
    store.seed("dim_metadata", spark.createDataFrame([("AAA", "a", "ENERGY")], DIM_METADATA))
    jobs.export_reports(store, scratch + "/csv")
    rows = spark.read.option("header", "true").csv(scratch + "/csv/sector_volume_summary").collect()
    assert [r.sector for r in rows] == ["Energy", "Energy", None]
    dr = spark.read.option("header", "true").csv(scratch + "/csv/daily_returns").collect()
    assert [(r.symbol, r.daily_return) for r in dr] == [("AAA", None), ("AAA", "0.5000"), ("ZZZ", None)]


def test_csv_doubles_are_plain_decimals(spark, scratch):
    from stockyard.sources.sinks import export_csv
    df = spark.createDataFrame([(1, 0.0009481920), (2, 271.98333333333335), (3, None), (4, 10.0)],
                               "k int, v double")
    export_csv(df, scratch + "/csv", ["k"])
    got = [r.v for r in spark.read.option("header", "true").csv(scratch + "/csv").collect()]
    assert got == ["0.000948192", "271.98333333333335", None, "10"]
    hard = [1e20, -1.2345678912e7, 5e-324, 1.7976931348623157e308, 3.141592653589793e-9, -0.0, 100.0, 12345678.5]
    export_csv(spark.createDataFrame([(i, v) for i, v in enumerate(hard)], "k int, v double"), scratch + "/hard", ["k"])
    got = [r.v for r in spark.read.option("header", "true").csv(scratch + "/hard").collect()]
    assert [float(v) for v in got] == hard and not any("E" in v for v in got)


def test_loads_survive_a_new_process(spark, scratch):
    base = prices_df(spark, [("AAA", 0, 1.0, 1), ("AAA", 40, 2.0, 1), ("BBB", 40, 3.0, 1), ("AAA", 80, 4.0, 1)])
    batch = prices_df(spark, [("AAA", 40, 9.0, 9), ("CCC", 41, 5.0, 1)])

    def run(mode):  # a new store object knows only what is on disk
        store = TableStore(spark, scratch)
        store.seed("stock_prices", base)
        loads.load_stock_prices(store, batch, mode)
        return rows(store.read("stock_prices"))

    added = run("ignore")
    assert len(added) == 5 and run("ignore") == added
    replaced = run("replace")
    assert len(replaced) == 5 and ("AAA", day(40), D(9), D(9), D(9), D(9), 9) in replaced
    assert run("replace") == replaced and run("ignore") == replaced


def test_replace_writes_only_the_months_of_the_batch(spark, store, scratch):
    loads.load_stock_prices(store, prices_df(spark, [("AAA", 1, 7.0, 7), ("AAA", 70, 7.0, 7)]), "replace")
    written = spark.read.parquet(store.path("stock_prices")).select("part").distinct().collect()
    assert sorted(r.part for r in written) == ["2024-01", "2024-03"]
    assert len(rows(store.read("stock_prices"))) == 4


def test_an_interrupted_first_write_of_marks_does_no_harm(spark, store):
    store.append("price_marks", loads.price_marks(store).limit(0))
    assert {r.symbol: r.max_date for r in loads.price_marks(store).collect()} == {"AAA": day(1), "BBB": day(0)}


def test_an_append_writes_one_file_for_each_small_month(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("stock_prices", prices_df(spark, [(f"S{i}", i % 60, 1.0, i) for i in range(600)]).repartition(8))
    assert len(store.read("stock_prices").inputFiles()) == 2
