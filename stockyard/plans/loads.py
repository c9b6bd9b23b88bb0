"""Keyed, incremental loads into the stored tables.

Each load computes what is new against the stored table, checks it, and
writes with the ``TableStore`` so a rerun on the same inputs adds nothing.
Default conflict handling is "existing rows win"; ``replace`` lets incoming
rows win instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import calendar_columns, path_date
from stockyard.operators.bars import latest_by
from stockyard.operators.merge import (high_water_marks, new_keys_only,
                                       new_rows_only, replace_by_key)
from stockyard.plans.store import TableStore
from stockyard.schemas import (FUNDAMENTAL_COLUMNS, MACRO_COLUMNS,
                               NEWS_COLUMNS, PRICE_COLUMNS)
from stockyard.sources.feeds import Parsed, latest_bars, parse_prices


class BatchRejected(Exception):
    """A batch broke a not-null or foreign-key rule; nothing was written."""

    def __init__(self, violations: DataFrame, count: int):
        super().__init__(f"{count} constraint violations; see .violations")
        self.violations = violations


def calendar_of(prices: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct trading date (not a full calendar)."""
    return prices.select("date").distinct().select("date", *calendar_columns("date"))


def landed_price_batch(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed landed bars, one per (symbol, date), and the quarantined files."""
    parsed = parse_prices(landed)
    return latest_bars(parsed.rows).select(*PRICE_COLUMNS), parsed.quarantine


def new_price_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch bars after each symbol's stored high-water mark.

    Marks are computed only for symbols present in the batch, so the stored
    table is scanned once and aggregated map-side.
    """
    symbols = batch.select("symbol").distinct()
    marks = high_water_marks(stored.join(symbols, "symbol", "left_semi"))
    return new_rows_only(batch, marks)


def price_marks(store: TableStore) -> DataFrame:
    """Latest stored date per symbol.

    Kept as the small ``price_marks`` table beside the fact, to which every
    price write adds, so a daily load does not scan the stored history to find
    its marks; computed from the fact while the table is absent or empty.
    """
    if store.exists("price_marks"):
        marks = store.read("price_marks")
        if not marks.isEmpty():
            return marks.groupBy("symbol").agg(F.max("max_date").alias("max_date"))
    return high_water_marks(store.read("stock_prices")).select("symbol", "max_date")


def update_price_marks(store: TableStore, written: DataFrame) -> None:
    """Add the dates of rows just written to ``price_marks``."""
    store.append("price_marks", written.groupBy("symbol").agg(F.max("date").alias("max_date")))


def constraint_violations(batch: DataFrame, profile_symbols: DataFrame) -> DataFrame:
    """(symbol, date, rule, column_name) for every not-null and profile
    foreign-key violation of a price batch."""
    nulls = None
    for c in ["symbol", "date"]:
        part = batch.where(F.col(c).isNull()).select(
            "symbol", "date", F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))
        nulls = part if nulls is None else nulls.unionByName(part)
    orphans = (batch.where(F.col("symbol").isNotNull())
               .join(profile_symbols.select("symbol").distinct(), "symbol", "left_anti")
               .select("symbol", "date", F.lit("foreign_key").alias("rule"),
                       F.lit("symbol").alias("column_name")))
    return nulls.unionByName(orphans)


def require_valid(violations: DataFrame) -> None:
    """Raise ``BatchRejected`` when any violation exists."""
    if violations.limit(1).count() > 0:
        raise BatchRejected(violations, violations.count())


def load_dim_date(store: TableStore, new_rows: DataFrame) -> None:
    """Add calendar rows for new trading dates."""
    current = store.read("dim_date")
    dates = new_rows.select("date").where(F.col("date").isNotNull()).distinct()
    fresh = dates.join(current.select("date"), "date", "left_anti")
    store.append("dim_date", fresh.select("date", *calendar_columns("date")))


def incoming_profiles(profiles: Parsed, new_rows: DataFrame) -> DataFrame:
    """Parsed profiles of symbols that received new bars, latest fetch per symbol."""
    wanted = profiles.rows.join(new_rows.select("symbol").distinct(), "symbol", "left_semi")
    return latest_by(wanted, ["symbol"], ["fetched_at", "path"]).select(
        "symbol", "company_name", "sector")


def note_touched(store: TableStore, rows: DataFrame, profile: bool) -> None:
    """Remember the symbols whose models the coming write will change, where ``touched_symbols`` is kept.

    ``since`` is the date of the first changed bar; null, as for a profile, if all rows may change."""
    since = F.lit(None).cast("date") if profile else F.when(F.count("date") == F.count("*"), F.min("date"))
    store.append("touched_symbols", rows.groupBy("symbol").agg(since.alias("since")).select("symbol", F.lit(profile).alias("profile"), "since"))


def changed_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys of a one-row-per-key batch whose bar is new or differs from the stored one (see ``daily_bars``)."""
    bar = F.struct("volume", "close_price", "open_price", "high", "low")
    both = stored.select("symbol", "date", bar.alias("_old")).unionByName(
        batch.select("symbol", "date", bar.alias("_new")), allowMissingColumns=True)
    return (both.repartition("symbol").groupBy("symbol", "date").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
            .where(F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).select("symbol", "date"))


def load_dim_metadata(store: TableStore, incoming: DataFrame) -> None:
    """Add profiles of symbols not yet in the dimension; existing ones are kept."""
    new = new_keys_only(store.read("dim_metadata"), incoming, ["symbol"])
    if store.exists("touched_symbols"):
        note_touched(store, new, profile=True)
    store.append("dim_metadata", new)


def load_stock_prices(store: TableStore, batch: DataFrame, on_conflict: str = "ignore") -> None:
    """Write a one-row-per-key price batch: ``ignore`` keeps stored rows,
    ``replace`` overwrites every stored row of a batch key (touched months only)."""
    keys = ["symbol", "date"]
    marks_kept = store.exists("price_marks")
    if store.exists("touched_symbols"):
        note_touched(store, changed_bars(store.rows_in_partitions_of("stock_prices", batch), batch), profile=False)
    if on_conflict == "ignore":
        store.append("stock_prices", new_keys_only(store.rows_in_partitions_of("stock_prices", batch), batch, keys))
    elif on_conflict == "replace":
        touched = store.rows_in_partitions_of("stock_prices", batch)
        store.replace_partitions("stock_prices", replace_by_key(touched, batch.select(*PRICE_COLUMNS), keys))
    else:
        raise ValueError(f"on_conflict must be 'ignore' or 'replace', not {on_conflict!r}")
    if marks_kept:
        update_price_marks(store, batch)


def latest_filings(facts: DataFrame) -> DataFrame:
    """One fact per (symbol, period_end_date, metric): the latest filed date (a
    missing date loses), ties by greater unit, form type and value."""
    return latest_by(facts.select(*FUNDAMENTAL_COLUMNS), ["symbol", "period_end_date", "metric"],
                     ["filed_date", "unit", "form_type", "value"]).select(*FUNDAMENTAL_COLUMNS)


def load_fundamentals(store: TableStore, facts: DataFrame) -> None:
    batch = latest_filings(facts)
    keys = ["symbol", "period_end_date", "metric"]
    store.append("fundamentals", new_keys_only(store.rows_in_partitions_of("fundamentals", batch), batch, keys))


def macro_batch(observations: DataFrame, start: str | dt.date | None = "2020-01-01") -> DataFrame:
    """Parsed observations from ``start`` on, one per (series_id, date): the
    newest document date, then the latest fetch."""
    obs = observations
    if start is not None:
        obs = obs.where(F.col("date") >= F.lit(start).cast("date"))
    obs = obs.withColumn("_pd", path_date("path"))
    return latest_by(obs.select("series_id", "date", "value", "_pd", "fetched_at"),
                     ["series_id", "date"], ["_pd", "fetched_at"]).select(*MACRO_COLUMNS)


def load_macros(store: TableStore, observations: DataFrame, start="2020-01-01") -> None:
    batch = macro_batch(observations, start)
    store.append("macros", new_keys_only(store.rows_in_partitions_of("macros", batch), batch, ["series_id", "date"]))


def news_batch(rows: DataFrame) -> DataFrame:
    """Distinct scored headlines, one per (symbol, url): greatest date, then
    score, then headline."""
    return latest_by(rows.select(*NEWS_COLUMNS).distinct(), ["symbol", "url"],
                     ["date", "sentiment_score", "headline"]).select(*NEWS_COLUMNS)


def load_news_sentiment(store: TableStore, rows: DataFrame) -> None:
    batch = news_batch(rows)
    store.append("news_sentiment", new_keys_only(store.rows_in_partitions_of("news_sentiment", batch), batch, ["symbol", "url"]))
