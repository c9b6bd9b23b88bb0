"""Series coverage against a brute-force count over the calendar."""

import datetime as dt

from pyspark.sql import functions as F

from stockyard import queries
from stockyard.operators.coverage import symbol_coverage, weekdays_between
from tests.helpers import day, prices_df


def brute_weekdays(a, b):
    n, d = 0, a
    while d <= b:
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def test_weekdays_between_matches_calendar(spark):
    pairs = [(day(i), day(i + j)) for i in range(7) for j in range(-1, 23)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(weekdays_between("a", "b").alias("n")).collect()]
    assert got == [brute_weekdays(a, b) for a, b in pairs]


def test_symbol_coverage_gaps_and_staleness(spark):
    # 2024-01-01 is a Monday; AAA misses Wednesday and stops a week before BBB.
    rows = [("AAA", d, 1.0, 1) for d in (0, 1, 3, 4)] + [("AAA", 4, 1.0, 2)] + \
           [("BBB", d, 1.0, 1) for d in (7, 8, 9, 10, 11, 13)]
    got = {r.symbol: r for r in symbol_coverage(prices_df(spark, rows)).collect()}
    assert (got["AAA"].bars, got["AAA"].stored_rows, got["AAA"].missing_weekdays) == (4, 5, 1)
    assert got["AAA"].weekdays_behind == 5
    assert got["BBB"].missing_weekdays == 0 and got["BBB"].weekdays_behind == 0


def test_quarantine_report_counts_every_rejected_file(spark, small_dir):
    report = queries.quarantine_report(spark, small_dir)
    assert report.where(F.col("files") < 1).count() == 0
    assert set(report.columns) == {"feed", "reason", "fetch_day", "files", "paths"}
