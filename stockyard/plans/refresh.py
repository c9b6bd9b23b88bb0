"""Marts brought up to date by what loads have changed, instead of being rebuilt.

Loads note the symbols they touch in ``touched_symbols``, and since when.  The models
of these symbols are computed anew and compared with the stored ones from the bar before
the first changed one, and only rows that differ are written.  Earlier rows can't differ,
as no model but the next day's return looks ahead.  A symbol's history is bounded by the
trading calendar, so the work follows the number of touched symbols, not the size of the marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.plans import marts
from stockyard.plans.store import ROW_KEYS, TableStore
from stockyard.schemas import TABLE_SCHEMAS

# The marts whose changes are reported.
MARTS = ["daily_performance", "sector_volume_summary", "fundamental_metrics", "macro_stock_context",
         "sentiment_vs_returns"]


def track_changes(store: TableStore) -> None:
    """From now on, loads note the symbols they touch; to be called once the marts are built."""
    if not store.exists("touched_symbols"):
        store.rebuild("touched_symbols", store.spark.createDataFrame([], TABLE_SCHEMAS["touched_symbols"]))


def differing_rows(stored: DataFrame, fresh: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Keys whose row was ``added``, ``removed`` or ``changed``, with its values before and after.

    Nulls agree with each other, in keys too, and so do doubles nearer than ``tolerance``."""
    values = [f for f in fresh.schema if f.name not in keys]
    packed = F.struct(*[F.col(f.name) for f in values])
    sides = stored.select(*keys, packed.alias("old")).unionByName(
        fresh.select(*keys, packed.alias("new")), allowMissingColumns=True)
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def agree(field) -> Column:
        old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
        same = old.eqNullSafe(new)
        return same | F.coalesce(F.abs(old - new) < tolerance, F.lit(False)) if field.dataType.typeName() == "double" else same

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~reduce(Column.__and__, map(agree, values)), "changed"))
    return both.withColumn("change", change).where("change is not null")


def refresh_changed_marts(store: TableStore) -> DataFrame:
    """Update the enriched model and the five marts for all touched symbols; returns what changed.

    One row for each mart row that was added, removed or changed.  All differences are found
    before the first is written, the enriched model, from which touched sectors are derived, is
    written last, and the notes of the loads go after that: a run that was stopped is repeated
    as a whole and ends in the same marts.
    """
    prices, meta = store.read("stock_prices"), store.read("dim_metadata")
    notes = store.read("touched_symbols").groupBy("symbol").agg(
        F.max("profile").alias("profile"), F.when(F.count("since") == F.count("*"), F.min("since")).alias("since"))
    # Rows are compared from ``start`` on, the last bar before the first changed one; all, if it is null.
    starts = prices.join(notes.select("symbol", "since"), "symbol").where("date < since").groupBy("symbol").agg(F.max("date").alias("start"))
    touched = store.freeze("touched", notes.join(starts, "symbol", "left").select("symbol", "profile", "start"))
    profiled = touched.where("profile")

    def of(rows: DataFrame, symbols: DataFrame = touched) -> DataFrame:
        return rows.join(symbols, "symbol", "left_semi")

    def late(rows: DataFrame) -> DataFrame:
        return rows.join(touched.select("symbol", "start"), "symbol").where(
            F.coalesce(F.col("date") >= F.col("start"), F.lit(True))).select(*rows.columns)

    def difference(name: str, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return store.freeze(name, differing_rows(stored, fresh, ROW_KEYS[name]))

    stored = store.read("prices_enriched")
    enriched = marts.prices_enriched(of(prices), meta)
    performance = marts.daily_performance(enriched)
    # Both models in one pass over the bars.
    models = store.freeze("models", late(enriched.select(*[c for c in enriched.columns if c not in performance.columns],
                                                         *marts.performance_columns())))
    enriched, performance = models.select(*enriched.columns), models.select(*performance.columns)
    changed = {"prices_enriched": difference("prices_enriched", late(stored), enriched)}

    # A sector's day is summed again over all its symbols if one of them changed, came or left.
    cells = changed["prices_enriched"].select("date", F.explode(F.array(
        F.when(F.col("old").isNotNull(), F.struct("old.sector")), F.when(F.col("new").isNotNull(), F.struct("new.sector")))).alias("_in"))
    cells = store.freeze("sector_days", cells.where("_in is not null").select("date", "_in.sector").distinct())

    def in_cells(rows: DataFrame) -> DataFrame:
        return rows.join(cells, (rows["date"] == cells["date"]) & rows["sector"].eqNullSafe(cells["sector"]), "left_semi")

    needed = ["symbol", "date", "sector", "volume", "daily_return"]
    same = stored.select(*needed).join(touched.select("symbol", "start", F.lit(True).alias("_touched")), "symbol", "left").where(
        "_touched is null or date < start")
    after = same.select(*needed).unionByName(enriched.select(*needed))
    fresh = {
        "daily_performance": performance,
        "sector_volume_summary": marts.sector_volume_summary(in_cells(after)),
        "fundamental_metrics": marts.fundamental_metrics(of(store.read("fundamentals"), profiled), meta),
        "macro_stock_context": marts.macro_stock_context(performance, store.read("macros")),
        "sentiment_vs_returns": marts.sentiment_vs_returns(late(store.read("news_sentiment")), performance),
    }
    for name in MARTS:
        kept = store.read(name)
        kept = in_cells(kept) if name == "sector_volume_summary" else of(kept, profiled) if name == "fundamental_metrics" else late(kept)
        changed[name] = difference(name, kept, fresh[name])
    for name in [*MARTS, "prices_enriched"]:
        store.change_rows(name, changed[name].select(*ROW_KEYS[name], "new.*", F.col("new").isNull().alias("_gone")))
    store.rebuild("touched_symbols", store.read("touched_symbols").limit(0))
    return reduce(DataFrame.unionByName, [changed[name].select(
        F.lit(name).alias("mart"), F.col(ROW_KEYS[name][0]).alias("entity"), F.col(ROW_KEYS[name][1]).alias("date"),
        F.col("form_type") if "form_type" in ROW_KEYS[name] else F.lit(None).cast("string").alias("form_type"), "change")
        for name in MARTS])
