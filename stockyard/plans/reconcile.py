"""Delivered against stored: which keys of the landed feeds are in the loaded tables, and which disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.bars import latest_by
from stockyard.plans.loads import latest_filings, macro_batch
from stockyard.sources.feeds import parse_company_facts, parse_macro_series, parse_news, parse_prices


def delivered(landed: DataFrame) -> dict[str, tuple[DataFrame, list[str], str]]:
    """Per feed: one landed row for each key, the key's columns (the first names the entity), and the value to compare."""
    prices = parse_prices(landed).rows.select("symbol", "date", "close_price", "fetched_at", "path")
    news = parse_news(landed).where(F.col("url").isNotNull()).select("symbol", "url", "date", "fetched_at")
    return {
        "prices": (latest_by(prices, ["symbol", "date"], ["fetched_at", "path", "close_price"]), ["symbol", "date"], "close_price"),
        "filings": (latest_filings(parse_company_facts(landed).rows), ["symbol", "period_end_date", "metric"], "value"),
        "macro": (macro_batch(parse_macro_series(landed).rows), ["series_id", "date"], "value"),
        "news": (latest_by(news, ["symbol", "url"], ["fetched_at", "date"]), ["symbol", "url"], "date"),
    }


def compare(batch: DataFrame, stored: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``entity``, ``landed_keys``, ``stored_keys``, ``missing_keys`` and ``conflicting_keys``.

    A key conflicts if no stored row of it holds the landed value; two nulls agree.  The stored
    rows only meet the batch's keys, which Spark sends to all tasks while they are few, and are
    reduced to a row per key before they are counted.
    """
    landed = batch.select(*keys, F.col(value).alias("_landed"))
    held = (stored.select(*keys, F.col(value).alias("_stored")).join(landed, keys)
            .groupBy(*keys).agg(F.max(F.col("_stored").eqNullSafe(F.col("_landed"))).alias("_agrees")))
    count = lambda condition: F.count(F.when(condition, 1))
    return landed.join(held, keys, "left").groupBy(F.col(keys[0]).alias("entity")).agg(
        F.count("*").alias("landed_keys"), count(F.col("_agrees").isNotNull()).alias("stored_keys"),
        count(F.col("_agrees").isNull()).alias("missing_keys"), count(~F.col("_agrees")).alias("conflicting_keys"))


def reconcile_loads(landed: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The comparison of each feed with its loaded table in ``stored``, in one result."""
    parts = [compare(batch, stored[feed], keys, value).select(F.lit(feed).alias("feed"), "*")
             for feed, (batch, keys, value) in delivered(landed).items()]
    return reduce(DataFrame.unionByName, parts)
