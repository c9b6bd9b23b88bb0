"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Queries whose job is
to write (models, loads, exports) write below a fresh folder under the
session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import coverage, history, indicators, merge, peers, quality
from stockyard.plans import forecast, jobs, loads, marts, reconcile, refresh, reports
from stockyard.sources import feeds, landed, sinks
from stockyard.plans.store import TableStore, create_tables as create_absent, table_columns
from stockyard.session import scratch_dir
from stockyard.schemas import NEWS_SENTIMENT, STOCK_PRICES
from stockyard.sources.tables import Tables, arriving_path
from stockyard.streaming import news as news_stream
from stockyard.streaming import prices as price_stream


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_dir(spark, label))


# ---- price reports -----------------------------------------------------------

def sma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five- and twenty-bar simple moving averages of the close."""
    return indicators.sma(Tables(spark, base_dir).stock_prices)


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily simple return against the previous stored bar, four places."""
    return indicators.daily_returns(Tables(spark, base_dir).stock_prices)


def volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """21-bar sample standard deviation of unrounded daily returns."""
    return indicators.volatility(Tables(spark, base_dir).stock_prices)


def cumulative_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return of each close against the symbol's first stored close, four places."""
    return indicators.cumulative_return(Tables(spark, base_dir).stock_prices)


def period_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars with returns."""
    return history.period_bars(Tables(spark, base_dir).stock_prices)


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest fall of each symbol's close from a peak, with its dates."""
    return history.max_drawdown(Tables(spark, base_dir).stock_prices)


# ---- staging views -----------------------------------------------------------

def stg_stock_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_stock_prices(Tables(spark, base_dir).stock_prices)


def stg_company_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_company_metadata(Tables(spark, base_dir).dim_metadata)


def stg_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_fundamentals(Tables(spark, base_dir).fundamentals)


def stg_macro_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_macro_indicators(Tables(spark, base_dir).macros)


def stg_news_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_news_sentiment(Tables(spark, base_dir).news_sentiment)


# ---- models and marts ----------------------------------------------------------

def _enriched(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    model = marts.prices_enriched(t.stock_prices, t.dim_metadata)
    if store is None:
        return model
    store.rebuild("prices_enriched", model)
    return store.read("prices_enriched")


def _performance(spark: SparkSession, base_dir: str, store: TableStore) -> DataFrame:
    store.rebuild("daily_performance", marts.daily_performance(_enriched(spark, base_dir)))
    return store.read("daily_performance")


def prices_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with profile, calendar, six-place return and first close, written as a table."""
    return _enriched(spark, base_dir, _store(spark, "prices_enriched"))


def daily_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily performance mart, written as a table."""
    return _performance(spark, base_dir, _store(spark, "daily_performance"))


def sector_volume_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.sector_volume_summary(_enriched(spark, base_dir))


def calendar_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.calendar_of(Tables(spark, base_dir).stock_prices)


def filings_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.filings_wide(Tables(spark, base_dir).fundamentals)


def fundamental_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.fundamental_metrics(t.fundamentals, t.dim_metadata)


def true_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.true_yoy_growth(Tables(spark, base_dir).fundamentals)


def macro_daily_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.macro_daily_wide(Tables(spark, base_dir).macros)


def macro_stock_context(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.macro_stock_context(marts.daily_performance(_enriched(spark, base_dir)), t.macros)


def macro_asof_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.macro_asof_correlation(_enriched(spark, base_dir), Tables(spark, base_dir).macros)


def sentiment_vs_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.sentiment_vs_returns(t.news_sentiment,
                                      marts.daily_performance(_enriched(spark, base_dir)))


def news_next_trading_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.news_next_trading_day(t.news_sentiment, t.stock_prices)


def sector_sentiment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    summary = marts.sector_volume_summary(_enriched(spark, base_dir))
    return marts.sector_sentiment_daily(t.news_sentiment, t.dim_metadata, summary)


def sector_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.sector_return_correlation(_enriched(spark, base_dir))


def peer_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's five closest peers by the correlation of daily returns."""
    return peers.peer_correlations(_enriched(spark, base_dir))


def return_quantiles_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.return_quantiles_by_sector(_enriched(spark, base_dir))


def news_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.news_reach_approx(Tables(spark, base_dir).news_sentiment)


# ---- landed documents ------------------------------------------------------------

def classify_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.classify_payloads(Tables(spark, base_dir).landed_files)


def parse_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.parse_prices(Tables(spark, base_dir).landed_files).rows


def parse_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.parse_profiles(Tables(spark, base_dir).landed_files).rows.drop("fetched_at")


def parse_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.parse_company_facts(Tables(spark, base_dir).landed_files).rows


def parse_macro_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.parse_macro_series(Tables(spark, base_dir).landed_files).rows


def parse_news(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.parse_news(Tables(spark, base_dir).landed_files)


def select_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.filing_census(Tables(spark, base_dir).landed_files)


def clean_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.headline_counts(Tables(spark, base_dir).landed_files)


def clean_macro_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.macro_observation_counts(Tables(spark, base_dir).landed_files)


def latest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed.latest_snapshots(Tables(spark, base_dir).landed_files)


def land_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table, written partitioned by feed and fetch day, read back."""
    path = scratch_dir(spark, "land_raw") + "/raw"
    landed.write_raw(landed.raw_snapshots(Tables(spark, base_dir).landed_files), path)
    return spark.read.parquet(path).select(*landed.RAW_COLUMNS)


def resolve_cik(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return landed.resolve_cik(t.stock_prices, t.ticker_directory)


def symbols_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.symbols_missing_profile(t.stock_prices, t.dim_metadata,
                                         feeds.parse_profiles(t.landed_files).rows)


def price_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marts.price_revisions(t.landed_files, t.stock_prices)


def reconcile_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed keys that the loaded tables hold, lack or contradict, per feed and symbol or series."""
    t = Tables(spark, base_dir)
    return reconcile.reconcile_loads(t.landed_files, {
        "prices": t.stock_prices, "filings": t.fundamentals, "macro": t.macros, "news": t.news_sentiment})


# ---- keyed merges and loads ---------------------------------------------------------

def _landed_batch(t: Tables) -> DataFrame:
    return loads.landed_price_batch(t.landed_files)[0]


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.high_water_marks(Tables(spark, base_dir).stock_prices)


def new_rows_only(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loads.new_price_rows(_landed_batch(t), t.stock_prices)


def _seeded_store(spark: SparkSession, base_dir: str, label: str, names=("stock_prices",)):
    t = Tables(spark, base_dir)
    store = _store(spark, label)
    jobs.seed_from(store, t, list(names))
    return t, store


def create_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absent warehouse tables created empty, then every table's columns, types and rows."""
    t, store = Tables(spark, base_dir), _store(spark, "create_tables")
    for name in ("stock_prices", "dim_metadata", "fundamentals", "macros", "news_sentiment"):
        store.seed(name, getattr(t, name))
    create_absent(store)
    return table_columns(store)


def insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed batch merged into stored prices, existing rows winning; written."""
    t, store = _seeded_store(spark, base_dir, "insert_if_absent")
    loads.load_stock_prices(store, store.freeze("batch", _landed_batch(t)), on_conflict="ignore")
    return store.read("stock_prices")


def replace_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed batch merged into stored prices, incoming rows winning; only the
    touched months are rewritten."""
    t, store = _seeded_store(spark, base_dir, "replace_by_key")
    loads.load_stock_prices(store, store.freeze("batch", _landed_batch(t)), on_conflict="replace")
    return store.read("stock_prices")


def enforce_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    new = loads.new_price_rows(_landed_batch(t), t.stock_prices)
    known = t.dim_metadata.select("symbol").unionByName(
        feeds.parse_profiles(t.landed_files).rows.select("symbol"))
    return loads.constraint_violations(new, known)


def load_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "load_dim_date")
    loads.load_dim_date(store, store.freeze("batch", loads.new_price_rows(_landed_batch(t), t.stock_prices)))
    return store.read("dim_date")


def load_dim_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "load_dim_metadata", ("stock_prices", "dim_metadata"))
    new = store.freeze("batch", loads.new_price_rows(_landed_batch(t), t.stock_prices))
    incoming = loads.incoming_profiles(feeds.parse_profiles(t.landed_files), new)
    loads.load_dim_metadata(store, store.freeze("profiles", incoming))
    return store.read("dim_metadata")


def latest_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = Tables(spark, base_dir).fundamentals
    return loads.latest_filings(facts).select(
        "symbol", "period_end_date", "metric", "form_type", "value", "unit", "filed_date")


def load_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "load_fundamentals", ("fundamentals",))
    return jobs.ingest_fundamentals(store, t.landed_files)


def load_macros(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "load_macros", ("macros",))
    return jobs.ingest_macros(store, t.landed_files, start="2020-01-01")


# ---- jobs -----------------------------------------------------------------------------

def ingest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "ingest_prices", ("stock_prices", "dim_metadata"))
    return jobs.ingest_prices(store, t.landed_files)


def replay_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "replay_prices", ("stock_prices", "dim_metadata"))
    return jobs.replay_prices(store, t.landed_files)


def replay_revised_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices after a replay of only those symbols whose newest snapshot contradicts them."""
    t, store = _seeded_store(spark, base_dir, "replay_revised_symbols", ("stock_prices", "dim_metadata"))
    return jobs.replay_revised_symbols(store, t.landed_files)


def custom_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars, volume and headlines of each symbol in 2025, run and exported as a named SQL report."""
    names = ("stock_prices", "dim_metadata", "fundamentals", "macros", "news_sentiment")
    _, store = _seeded_store(spark, base_dir, "custom_reports", names)
    return reports.run_reports(store, scratch_dir(spark, "custom_reports"))["market_activity"]


def ingest_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "ingest_fundamentals", ("fundamentals",))
    return jobs.ingest_fundamentals(store, t.landed_files)


def ingest_macros(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "ingest_macros", ("macros",))
    return jobs.ingest_macros(store, t.landed_files, start="2020-01-01")


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed sentiment for each cleaned landed headline."""
    t = Tables(spark, base_dir)
    arts = feeds.parse_news(t.landed_files)
    return jobs.score_sentiment(arts, t.lexicon).select(
        "symbol", "date", "headline", "sentiment_score", "source", "url", "path")


def ingest_news(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "ingest_news", ("news_sentiment",))
    return jobs.ingest_news(store, t.landed_files, t.lexicon)


ALL_TABLES = ("stock_prices", "dim_metadata", "fundamentals", "macros", "news_sentiment")


def build_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "build_marts", ALL_TABLES)
    return jobs.build_marts(store)


def refresh_changed_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed in the stored marts once new profiles and the newest price snapshots were loaded.

    The marts are updated row by row, not rebuilt."""
    t, store = _seeded_store(spark, base_dir, "refresh_changed_marts", ALL_TABLES)
    jobs.build_marts(store)
    refresh.track_changes(store)
    new = store.freeze("batch", loads.new_price_rows(_landed_batch(t), t.stock_prices))
    incoming = loads.incoming_profiles(feeds.parse_profiles(t.landed_files), new)
    loads.load_dim_metadata(store, store.freeze("profiles", incoming))
    bars = jobs.snapshot_bars(t.landed_files, landed.newest_documents(t.landed_files)).rows
    loads.load_stock_prices(store, store.freeze("bars", bars), on_conflict="replace")
    return refresh.refresh_changed_marts(store)


def daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "daily_run", ALL_TABLES)
    return jobs.daily_run(store, t.landed_files, t.lexicon)


def backfill_by_fetch_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t, store = _seeded_store(spark, base_dir, "backfill", ("stock_prices", "dim_metadata"))
    return jobs.backfill_by_fetch_day(store, t.landed_files)


# ---- data checks ------------------------------------------------------------------------

def _performance_lazy(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.daily_performance(_enriched(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    perf = _performance_lazy(spark, base_dir)
    models = {n: getattr(t, n) for n in ALL_TABLES}
    models["daily_performance"] = perf
    models["macro_stock_context"] = marts.macro_stock_context(perf, t.macros)
    return quality.check_not_null(models)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.check_unique(t.dim_metadata, t.news_sentiment, _performance_lazy(spark, base_dir))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.check_relationships(_performance_lazy(spark, base_dir), t.dim_metadata)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_accepted_values(Tables(spark, base_dir).dim_metadata)


def check_negative_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.negative_prices(Tables(spark, base_dir).stock_prices)


def check_negative_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.negative_volume(Tables(spark, base_dir).stock_prices)


def check_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.high_below_low(Tables(spark, base_dir).stock_prices)


def check_cumulative_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cumulative_base(_performance_lazy(spark, base_dir))


def check_table_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.repeated_keys({n: getattr(t, n) for n in ALL_TABLES})


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts into a fresh store, then run every data check."""
    t, store = _seeded_store(spark, base_dir, "quality_report", ALL_TABLES)
    counted: dict[str, dict[str, int]] = {}
    jobs.build_marts(store, counted=counted)
    return jobs.run_quality_report(store, counted)


# ---- exports and bulk loads --------------------------------------------------------------

def export_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """New landed bars written as JSON Lines and read back with table types."""
    t = Tables(spark, base_dir)
    path = scratch_dir(spark, "export_jsonl") + "/prices"
    sinks.export_jsonl(loads.new_price_rows(_landed_batch(t), t.stock_prices), path)
    return sinks.read_jsonl(spark, path, STOCK_PRICES)


def bulk_load_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored headlines exported as JSON Lines, then bulk-loaded by column name
    into a table with strings cut to their declared widths."""
    root = scratch_dir(spark, "bulk_load_jsonl")
    sinks.export_jsonl(Tables(spark, base_dir).news_sentiment, root + "/export")
    loaded = sinks.bulk_load_jsonl(spark, root + "/export", NEWS_SENTIMENT, sinks.NEWS_WIDTHS)
    store = TableStore(spark, root + "/tables")
    store.append("news_sentiment", loaded)
    return store.read("news_sentiment")


REPORTS = {
    "sma": indicators.sma,
    "daily_returns": indicators.daily_returns,
    "volatility": indicators.volatility,
    "cumulative_return": indicators.cumulative_return,
}


def export_reports_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four price reports as ordered CSV files; the daily returns file read back."""
    prices = Tables(spark, base_dir).stock_prices
    root = scratch_dir(spark, "reports")
    for name, report in REPORTS.items():
        sinks.export_csv(report(prices), f"{root}/{name}", ["symbol", "date"])
    cols = ["symbol", "date", "close_price", "prev_close", "daily_return"]
    return sinks.read_csv_text(spark, f"{root}/daily_returns", cols).orderBy("symbol", "date")


def compact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price table rewritten sorted by symbol and date, statistics refreshed."""
    path = scratch_dir(spark, "compact") + "/stock_prices"
    return sinks.compact_table(spark, Tables(spark, base_dir).stock_prices, path, ["symbol", "date"])


# ---- streams ---------------------------------------------------------------------------------

def stream_news_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored headlines read as a stream; running count and mean per symbol and day."""
    root = scratch_dir(spark, "stream_news")
    query = news_stream.run_news_daily_sentiment(spark, arriving_path(base_dir, "news_sentiment"), root + "/out",
                                                 root + "/checkpoint")
    query.awaitTermination()
    return news_stream.current_daily_sentiment(spark, root + "/out")


def stream_ingest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files read as a stream and merged into the price table per micro-batch."""
    root = scratch_dir(spark, "stream_prices")
    store = TableStore(spark, root + "/tables")
    query = price_stream.run_price_stream(spark, arriving_path(base_dir, "landed_files"), store, root + "/checkpoint")
    query.awaitTermination()
    return price_stream.published_prices(store, Tables(spark, base_dir).stock_prices)


# ---- operational reports -------------------------------------------------------------

def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: stored range, bars, weekdays without a bar and weekdays behind."""
    return coverage.symbol_coverage(Tables(spark, base_dir).stock_prices)


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable landed files per feed, reason and fetch day."""
    return feeds.quarantine_report(Tables(spark, base_dir).landed_files)
