"""End-to-end jobs: landed documents to tables, tables to marts, then checks.

Every job works on all symbols at once and writes through a ``TableStore``;
each step is idempotent, so a job stopped part way is rerun from the start
and ends in the same state.  Batches are frozen (written and read back)
before the tables they were computed from are changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import symbol_from_path, utc_date
from stockyard.operators import indicators
from stockyard.functions.sentiment import score_sentiment
from stockyard.operators import quality
from stockyard.operators.bars import latest_by
from stockyard.operators.merge import new_keys_only, new_rows_only
from stockyard.plans import marts
from stockyard.plans.loads import (calendar_of, constraint_violations,
                                   incoming_profiles, landed_price_batch,
                                   load_dim_date, load_dim_metadata,
                                   load_fundamentals, load_macros,
                                   load_news_sentiment, load_stock_prices,
                                   price_marks, require_valid)
from stockyard.plans.store import TableStore
from stockyard.schemas import NEWS_COLUMNS, PRICE_COLUMNS
from stockyard.sources.feeds import (QUARANTINE_COLUMNS, TRACKED_CONCEPTS, Parsed, parse_company_facts,
                                     parse_macro_series, parse_news, parse_prices, parse_profiles,
                                     payload_status, unusable, with_keys)
from stockyard.sources.landed import newest_documents
from stockyard.sources.sinks import export_csv

# Bars of history the moving windows of the performance mart look back over.
MART_LOOKBACK = 20


def record_quarantine(store: TableStore, quarantined: DataFrame) -> None:
    """Add quarantined files (feed, path, fetched_at, reason) not yet recorded."""
    q = quarantined.select(*QUARANTINE_COLUMNS).distinct()
    q = store.freeze("quarantined", q)  # else the documents are parsed twice
    store.append("quarantine", new_keys_only(store.read_or_empty("quarantine", q), q,
                                             QUARANTINE_COLUMNS))


def seed_from(store: TableStore, tables, names: list[str]) -> None:
    """First load of the store's tables from an existing set of stored tables."""
    for name in names:
        store.seed(name, getattr(tables, name))
    if "stock_prices" in names:
        store.seed("dim_date", calendar_of(getattr(tables, "stock_prices")))


def of_symbols(landed: DataFrame, symbols: list[str] | DataFrame | None) -> DataFrame:
    """The landed files of the chosen symbols (a list, or a table with ``symbol``), or all."""
    if isinstance(symbols, DataFrame):
        return landed.join(symbols.select(F.col("symbol").alias("_symbol")), symbol_from_path("path") == F.col("_symbol"), "left_semi")
    return landed if symbols is None else landed.where(symbol_from_path("path").isin(symbols))


# ---- ingestion ----------------------------------------------------------------------

def ingest_prices(store: TableStore, landed: DataFrame, on_conflict: str = "ignore",
                  on_violation: str = "report", symbols: list[str] | None = None) -> DataFrame:
    """Daily incremental price load, of all symbols or the chosen ones.

    Parse landed price documents (error bodies, empty series and bad files
    contribute nothing and bad files are quarantined), keep bars after each
    symbol's high-water mark, and check the batch for null keys and symbols
    without any stored or landed profile before anything is written.  The
    violations are recorded in ``constraint_violations``.  A null key raises
    ``BatchRejected`` and no loaded table changes; so does a missing profile
    with ``on_violation="reject"``, while with ``"report"`` the load goes on.  Then the date and profile dimensions are written, and finally
    the price fact.
    """
    if on_violation not in ("reject", "report"):
        raise ValueError(f"on_violation must be 'reject' or 'report', not {on_violation!r}")
    landed = of_symbols(landed, symbols)
    batch, bad_prices = landed_price_batch(landed)
    profiles = parse_profiles(landed)
    if not store.exists("price_marks") or store.read("price_marks").isEmpty():
        store.append("price_marks", price_marks(store))
    new = new_rows_only(batch, price_marks(store))
    known = store.read("dim_metadata").select("symbol").unionByName(profiles.rows.select("symbol"))
    record_quarantine(store, bad_prices.unionByName(profiles.quarantine).unionByName(unusable(landed, "prices")))
    new = store.freeze("price_batch", new)
    violations = store.freeze("violations", constraint_violations(new, known))
    store.rebuild("constraint_violations", violations)
    require_valid(violations if on_violation == "reject" else violations.where("rule = 'not_null'"))
    load_dim_date(store, new)
    load_dim_metadata(store, store.freeze("profile_batch", incoming_profiles(profiles, new)))
    load_stock_prices(store, new, on_conflict)
    return store.read("stock_prices")


def snapshot_bars(landed: DataFrame, snaps: DataFrame) -> Parsed:
    """The bars of the price documents chosen in ``snaps``; of equally new fetches of a path the
    greatest body counts."""
    chosen = landed.where(F.col("feed") == "prices").join(
        snaps.select(F.col("price_path").alias("path"), F.col("price_fetched_at").alias("fetched_at")), ["path", "fetched_at"], "left_semi")
    usable = with_keys(chosen).withColumn("_status", payload_status()).where("_status = 'ok'").select("feed", "path", "fetched_at", "body")
    parsed = parse_prices(latest_by(usable, ["feed", "path"], ["fetched_at", "body"]))
    batch = latest_by(parsed.rows, ["symbol", "date"], ["fetched_at", "path"]).select(*PRICE_COLUMNS)
    return Parsed(batch, parsed.quarantine)


def revised_symbols(batch: DataFrame, prices: DataFrame) -> DataFrame:
    """Symbols with a batch bar that differs from a stored row of its key (null against a value differs)."""
    values = [c for c in PRICE_COLUMNS if c not in ("symbol", "date")]
    landed = batch.select("symbol", "date", F.struct(*values).alias("_landed"))
    both = prices.select("symbol", "date", F.struct(*values).alias("_stored")).join(landed, ["symbol", "date"])
    return both.where(~F.col("_stored").eqNullSafe(F.col("_landed"))).select("symbol").distinct()


def replay_revised_symbols(store: TableStore, landed: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """``replay_prices`` for the chosen symbols, by default those whose newest snapshot contradicts stored prices.

    No other symbol's rows change, even where newer bars have landed.
    """
    if symbols is None:
        batch = snapshot_bars(landed, newest_documents(landed)).rows
        symbols = store.freeze("revised_symbols", revised_symbols(batch, store.read("stock_prices")))
    return replay_prices(store, landed, symbols)


def replay_prices(store: TableStore, landed: DataFrame, symbols: list[str] | DataFrame | None = None) -> DataFrame:
    """Reload the newest usable snapshot per symbol, or chosen symbol, with no high-water filter.

    Batch bars replace every stored row of their key; profiles from the
    chosen profile files are added for batch symbols; symbols with no usable
    snapshot, given ones without any file too, are recorded in ``replay_missing``; marts of touched symbols are
    rebuilt when they exist.
    """
    landed = of_symbols(landed, symbols)
    snaps = store.freeze("snapshots", newest_documents(landed))
    parsed = snapshot_bars(landed, snaps)
    record_quarantine(store, parsed.quarantine)
    batch = store.freeze("replay_batch", parsed.rows)
    profile_files = landed.join(snaps.select(F.col("profile_path").alias("path"),
                                             F.col("profile_fetched_at").alias("fetched_at")),
                                ["path", "fetched_at"], "left_semi")
    profiles = parse_profiles(profile_files)
    missing = snaps.where("missing").select("symbol")
    if isinstance(symbols, list) and symbols:
        given = store.spark.createDataFrame([(s,) for s in symbols], "symbol string")
        missing = missing.unionByName(given.join(snaps, "symbol", "left_anti")).distinct()
    store.rebuild("replay_missing", missing)
    load_dim_metadata(store, store.freeze("profile_batch", incoming_profiles(profiles, batch)))
    load_dim_date(store, batch)
    load_stock_prices(store, batch, on_conflict="replace")
    if store.exists("daily_performance"):
        rebuild_symbols(store, batch.select("symbol").distinct())
    return store.read("stock_prices")


def ingest_fundamentals(store: TableStore, landed: DataFrame,
                        concepts: dict[str, str] = TRACKED_CONCEPTS) -> DataFrame:
    """Load the facts of ``concepts``, a map from reported concept to metric name."""
    parsed = parse_company_facts(landed, concepts)
    record_quarantine(store, parsed.quarantine)
    load_fundamentals(store, store.freeze("filing_batch", parsed.rows))
    return store.read("fundamentals")


def ingest_macros(store: TableStore, landed: DataFrame, start="2020-01-01") -> DataFrame:
    parsed = parse_macro_series(landed)
    record_quarantine(store, parsed.quarantine.unionByName(unusable(landed, "macro")))
    load_macros(store, store.freeze("macro_batch", parsed.rows), start)
    return store.read("macros")


def scored_headlines(landed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Usable landed articles with a computed sentiment score, in table columns."""
    arts = parse_news(landed).where(F.col("date").isNotNull() & F.col("url").isNotNull())
    return score_sentiment(arts, lexicon).select(*NEWS_COLUMNS)


def ingest_news(store: TableStore, landed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parse, clean and score landed headlines; add new (symbol, url) pairs."""
    record_quarantine(store, unusable(landed, "news"))
    batch = store.freeze("news_batch", scored_headlines(landed, lexicon))
    load_news_sentiment(store, batch)
    return store.read("news_sentiment")


# ---- models ---------------------------------------------------------------------------

def refresh_daily_performance(store: TableStore, enriched: DataFrame,
                              lookback: int = MART_LOOKBACK) -> None:
    """Append mart rows after each symbol's latest mart date (all rows for new
    symbols).  The windows see the last ``lookback`` mart bars of the symbol,
    which come from a top-k per symbol, so the rest of the history is not
    re-windowed; returns and first closes come from the enriched model."""
    if not store.exists("daily_performance"):
        store.append("daily_performance", marts.daily_performance(enriched))
        return
    mart = store.read("daily_performance")
    recent = Window.partitionBy("symbol").orderBy(F.desc("date"))
    # Once written, this table is known to be small, and Spark sends it to the enriched rows instead of shuffling these.
    tails = store.freeze("mart_tails", mart.select("symbol", "date", F.row_number().over(recent).alias("_rn"))
                         .where(F.col("_rn") <= max(lookback, 1)).groupBy("symbol")
                         .agg(F.min("date").alias("_start"), F.max("date").alias("_mark")))
    rows = (enriched.join(tails.select("symbol", "_start"), "symbol", "left")
            .where(F.col("_start").isNull() | (F.col("date") >= F.col("_start"))).drop("_start"))
    model = marts.daily_performance(rows)
    fresh = (model.join(tails.select("symbol", "_mark"), "symbol", "left")
             .where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
             .select(*model.columns))
    store.append("daily_performance", store.freeze("mart_batch", fresh))


def refresh_enriched(store: TableStore) -> None:
    """Append enriched rows for bars after each symbol's latest enriched date.

    Only the last enriched row per symbol (a top-1 per symbol) and the new
    bars are read, so a daily run does not re-window the whole history.
    Symbols whose current profile differs from the one their rows carry are
    rebuilt in full, so the table always equals a rebuild.
    """
    prices, meta = store.read("stock_prices"), store.read("dim_metadata")
    if not store.exists("prices_enriched"):
        store.rebuild("prices_enriched", marts.prices_enriched(prices, meta))
        return
    enriched = store.read("prices_enriched")
    latest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    tails = store.freeze("enriched_tails", enriched.select(
        "symbol", "date", "close_price", "first_close", "company_name", "sector",
        F.row_number().over(latest).alias("_rn")).where(F.col("_rn") == 1).select(
        "symbol", F.col("date").alias("_mark"), F.col("close_price").alias("_last"),
        F.col("first_close").alias("_first"), F.col("company_name").alias("_name"),
        F.col("sector").alias("_sector")))
    profiles = marts.profile_per_symbol(meta, titled=True)
    changed = (tails.join(profiles, "symbol", "left")
               .where(~F.col("_name").eqNullSafe(F.col("company_name"))
                      | ~F.col("_sector").eqNullSafe(F.col("sector")))
               .select("symbol"))
    fresh = prices.join(tails.select("symbol", "_mark"), "symbol", "left").where(
        F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))).drop("_mark")
    new = marts.prices_enriched_after(fresh, meta, tails.select("symbol", "_mark", "_last", "_first"))
    new = store.freeze("enriched_batch", new.join(changed, "symbol", "left_anti").select(*new.columns))
    store.append("prices_enriched", new)
    changed = store.freeze("profile_changes", changed)
    if changed.limit(1).count() > 0:
        rebuild_symbols(store, changed, marts_too=store.exists("daily_performance"))


def rebuild_symbols(store: TableStore, symbols: DataFrame, marts_too: bool = True) -> None:
    """Recompute the enriched model and the performance mart for ``symbols`` and
    replace only the partitions holding them."""
    prices = store.read("stock_prices").join(symbols, "symbol", "left_semi")
    enriched = marts.prices_enriched(prices, store.read("dim_metadata"))
    models = [("prices_enriched", enriched)]
    if marts_too:
        models.append(("daily_performance", marts.daily_performance(enriched)))
    for name, model in models:
        model = store.freeze(name, model)
        kept = store.rows_in_partitions_of(name, model).join(symbols, "symbol", "left_anti")
        store.replace_partitions(name, kept.select(*model.columns).unionByName(model))


def staging_views(store: TableStore, loaded_at=None) -> dict[str, DataFrame]:
    """The staging view of each loaded table, by name."""
    return {
        "stg_stock_prices": marts.stg_stock_prices(store.read("stock_prices"), loaded_at),
        "stg_company_metadata": marts.stg_company_metadata(store.read("dim_metadata"), loaded_at),
        "stg_fundamentals": marts.stg_fundamentals(store.read("fundamentals"), loaded_at),
        "stg_macro_indicators": marts.stg_macro_indicators(store.read("macros"), loaded_at),
        "stg_news_sentiment": marts.stg_news_sentiment(store.read("news_sentiment"), loaded_at),
    }


def build_marts(store: TableStore, loaded_at=None, counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Staging views, the enriched model (rebuilt), the performance mart
    (refreshed incrementally) and the other marts (rebuilt); returns the
    row count of every model.  Rows of rebuilt marts are checked while they are
    written; the violations are put in ``counted``, by mart, for the quality report."""
    spark, meta, staged = store.spark, store.read("dim_metadata"), staging_views(store, loaded_at)
    for name, view in staged.items():
        view.createOrReplaceTempView(name)
    refresh_enriched(store)
    enriched = store.read("prices_enriched")
    refresh_daily_performance(store, enriched)
    performance = store.read("daily_performance")
    rebuilt = {
        "sector_volume_summary": marts.sector_volume_summary(enriched),
        "fundamental_metrics": marts.fundamental_metrics(store.read("fundamentals"), meta),
        "macro_stock_context": marts.macro_stock_context(performance, store.read("macros")),
        "sentiment_vs_returns": marts.sentiment_vs_returns(store.read("news_sentiment"), performance),
    }
    for name, mart in rebuilt.items():
        failures = store.rebuild(name, mart, measures=quality.row_failures(name))
        if counted is not None:
            counted[name] = failures
    names = ["prices_enriched", "daily_performance", "sector_volume_summary",
             "fundamental_metrics", "macro_stock_context", "sentiment_vs_returns"]
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("model"), "rows")
              for n in staged]
    counts += [store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("model"), "rows")
               for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_quality_report(store: TableStore, counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """All data checks over the stored tables and marts; ``counted`` is what ``build_marts`` found just before."""
    models = staging_views(store)
    for n in ["prices_enriched", "daily_performance", "sector_volume_summary",
              "fundamental_metrics", "macro_stock_context", "sentiment_vs_returns"]:
        models[n] = store.read(n)
    store.rebuild("quality_report", quality.quality_report(models, counted))
    return store.read("quality_report")


def daily_run(store: TableStore, landed: DataFrame, lexicon: DataFrame, loaded_at=None) -> DataFrame:
    """The weekday run: prices, filings, macros and news, then marts, then checks."""
    ingest_prices(store, landed)
    ingest_fundamentals(store, landed)
    ingest_macros(store, landed)
    ingest_news(store, landed, lexicon)
    counted: dict[str, dict[str, int]] = {}
    build_marts(store, loaded_at, counted)
    return run_quality_report(store, counted)


def backfill_by_fetch_day(store: TableStore, landed: DataFrame) -> DataFrame:
    """Replay landed files one UTC fetch day after another through the
    incremental price load and the mart refresh.

    Finished days are recorded in ``backfill_progress``; a restarted backfill
    resumes after the last finished day.
    """
    spark = store.spark
    with_day = landed.withColumn("_day", utc_date("fetched_at"))
    days = [r["_day"] for r in with_day.select("_day").distinct().orderBy("_day").collect()]
    done = {r["day"] for r in store.read_or_empty(
        "backfill_progress", spark.createDataFrame([], "day date")).collect()}
    if not store.exists("daily_performance"):
        refresh_enriched(store)
        refresh_daily_performance(store, store.read("prices_enriched"))
    for day in days:
        if day in done:
            continue
        ingest_prices(store, with_day.where(F.col("_day") == F.lit(day)).drop("_day"))
        refresh_enriched(store)
        refresh_daily_performance(store, store.read("prices_enriched"))
        store.append("backfill_progress", spark.createDataFrame([(day,)], "day date"))
    return store.read("daily_performance")


def export_reports(store: TableStore, folder: str) -> None:
    """Write the four price reports (ordered by symbol and date) and the sector
    summary (ordered by sector, nulls last, then date) as CSV files below a
    new ``folder``."""
    prices = store.read("stock_prices")
    for name, report in [("sma", indicators.sma), ("daily_returns", indicators.daily_returns),
                         ("volatility", indicators.volatility),
                         ("cumulative_return", indicators.cumulative_return)]:
        export_csv(report(prices), f"{folder}/{name}", ["symbol", "date"])
    summary = store.read("sector_volume_summary") if store.exists("sector_volume_summary") else \
        marts.sector_volume_summary(marts.prices_enriched(prices, store.read("dim_metadata")))
    export_csv(summary, f"{folder}/sector_volume_summary", [F.asc_nulls_last("sector"), "date"])
