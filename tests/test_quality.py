"""Data checks find seeded violations and pass clean data."""

from decimal import Decimal

from stockyard.operators import quality
from stockyard.plans import marts
from stockyard.schemas import DIM_METADATA, STOCK_PRICES
from tests.helpers import D, day, prices_df


def test_price_checks_find_seeded_rows(spark):
    bad = spark.createDataFrame([
        ("AAA", day(0), D(-1), D(2), D(1), D(1), 10),      # negative open
        ("AAA", day(1), D(1), D(1), D(2), D(1), 10),       # high below low
        ("AAA", day(2), D(1), D(2), D(1), D(1), -5),       # negative volume
        ("AAA", day(3), D(1), D(2), D(1), D(1), 0),        # zero volume passes
        ("AAA", day(4), None, None, D(1), D(0), None),     # nulls and zero close pass
    ], STOCK_PRICES)
    assert [r.date for r in quality.negative_prices(bad).collect()] == [day(0)]
    assert [r.date for r in quality.high_below_low(bad).collect()] == [day(1)]
    assert [r.date for r in quality.negative_volume(bad).collect()] == [day(2)]


def test_accepted_values_title_case_and_padding(spark):
    meta = spark.createDataFrame([
        ("A", "a", "TECHNOLOGY"), ("B", "b", "LIFE SCIENCES"), ("C", "c", " ENERGY"),
        ("D", "d", ""), ("E", "e", None), ("F", "f", "real estate"),
    ], DIM_METADATA)
    got = {r.sector: r.rows for r in quality.check_accepted_values(meta).collect()}
    assert got == {"Life Sciences": 1, " Energy": 1, "": 1}


def test_unique_relationships_and_cumulative_base(spark):
    prices = prices_df(spark, [("AAA", 0, 0.0, 1), ("AAA", 1, 2.0, 1), ("ZZZ", 0, 1.0, 1)])
    meta = spark.createDataFrame([("AAA", "x", "ENERGY"), ("AAA", "y", "ENERGY")], DIM_METADATA)
    perf = marts.daily_performance(marts.prices_enriched(prices, meta))
    assert [(r.symbol, r.rows) for r in quality.check_relationships(perf, meta).collect()] == [("ZZZ", 1)]
    base = quality.cumulative_base(perf).collect()
    assert [(r.symbol, r.date) for r in base] == [("AAA", day(0)), ("AAA", day(1))]
    news = spark.createDataFrame([("AAA", day(0), "h", Decimal("0.1"), "s", "u1"),
                                  ("BBB", day(0), "h", Decimal("0.1"), "s", "u1")],
                                 "symbol string, date date, headline string, sentiment_score decimal(5,4), source string, url string")
    dup = {(r.model, r.value): r.occurrences for r in quality.check_unique(meta, news, perf).collect()}
    assert dup == {("dim_metadata", "AAA"): 2, ("news_sentiment", "u1"): 2}


def test_repeated_keys_count_distinct_rows(spark):
    prices = prices_df(spark, [("AAA", 0, 1.0, 1), ("AAA", 0, 1.0, 1), ("AAA", 1, 1.0, 1),
                               ("AAA", 1, 2.0, 1), ("AAA", 2, 1.0, 1)])
    empty = {n: spark.createDataFrame([], s) for n, s in [
        ("dim_metadata", DIM_METADATA)]}
    from stockyard.schemas import FUNDAMENTALS, MACROS, NEWS_SENTIMENT
    tables = {"stock_prices": prices, "dim_metadata": empty["dim_metadata"],
              "fundamentals": spark.createDataFrame([], FUNDAMENTALS),
              "macros": spark.createDataFrame([], MACROS),
              "news_sentiment": spark.createDataFrame([], NEWS_SENTIMENT)}
    got = {r.key_value: (r.rows, r.distinct_rows) for r in quality.repeated_keys(tables).collect()}
    assert got == {f"AAA|{day(0).isoformat()}": (2, 1), f"AAA|{day(1).isoformat()}": (2, 2)}
