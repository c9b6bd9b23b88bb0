"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from stockyard.sources.tables import table_path

TABLES = ["stock_prices", "dim_metadata", "fundamentals", "macros", "news_sentiment",
          "landed_files", "ticker_directory", "lexicon"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base_dir, t)}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in records)


def assert_same(spark_rows, duck_rows, places: int = 9) -> None:
    a, b = rows_of(spark_rows, places), rows_of(duck_rows, places)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{sum((a - b).values())} rows only in Spark, e.g. {only_a}; "
                             f"{sum((b - a).values())} only in DuckDB, e.g. {only_b}")
