"""Data-quality checks: each returns its violating rows (or counts).

A check passes when it returns nothing.  ``quality_report`` runs the full
suite declared for the staged tables, the intermediate model and the marts.
What a row alone can violate is counted in one pass per model, or already while
the model is written (``row_failures`` with ``DataFrame.observe``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import title_case
from stockyard.schemas import PRICE_COLUMNS, TABLE_KEYS

# Sector labels accepted after title-casing.
ACCEPTED_SECTORS = [
    "Communication Services", "Consumer Cyclical", "Consumer Discretionary", "Energy",
    "Financials", "Healthcare", "Industrials", "Materials", "Real Estate", "Technology",
    "Utilities",
]

# Columns declared never null on the stored tables and two marts.
NOT_NULL_COLUMNS = {
    "stock_prices": ["symbol", "date", "open_price", "high", "low", "close_price", "volume"],
    "dim_metadata": ["symbol", "company_name", "sector"],
    "fundamentals": ["symbol", "period_end_date", "metric"],
    "macros": ["series_id", "date", "value"],
    "news_sentiment": ["symbol", "date", "headline", "sentiment_score", "url"],
    "daily_performance": ["symbol_date", "symbol", "date", "company_name", "sector", "close_price"],
    "macro_stock_context": ["symbol", "date", "sector", "daily_return", "close_price"],
}


NEGATIVE_PRICE = "open_price < 0 or high < 0 or low < 0 or close_price < 0"
NEGATIVE_VOLUME = "volume < 0"
HIGH_BELOW_LOW = "high < low"
NO_CUMULATIVE_BASE = "close_price is not null and cumulative_return is null"


def null_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """(model, column_name, failures) for each column, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).alias("failures")) for c in columns]))
    return counts.select(pairs.alias("p")).select(
        F.lit(model).alias("model"), "p.column_name", "p.failures")


def check_not_null(models: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    columns = columns or NOT_NULL_COLUMNS
    parts = [null_counts(m, models[m], cols) for m, cols in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def duplicated_values(model: str, df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in two or more rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_unique(dim_metadata: DataFrame, news: DataFrame, performance: DataFrame) -> DataFrame:
    return (duplicated_values("dim_metadata", dim_metadata, "symbol")
            .unionByName(duplicated_values("news_sentiment", news, "url"))
            .unionByName(duplicated_values("daily_performance", performance, "symbol_date")))


def check_relationships(performance: DataFrame, dim_metadata: DataFrame) -> DataFrame:
    """Performance symbols with no profile, with their row counts."""
    counts = (performance.where(F.col("symbol").isNotNull()).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.join(dim_metadata.select("symbol").distinct(), "symbol", "left_anti")


def check_accepted_values(dim_metadata: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    accepted = accepted or ACCEPTED_SECTORS
    titled = dim_metadata.select(title_case("sector").alias("sector"))
    return (titled.where(F.col("sector").isNotNull() & ~F.col("sector").isin(accepted))
            .groupBy("sector").agg(F.count(F.lit(1)).alias("rows")))


def negative_prices(prices: DataFrame) -> DataFrame:
    return prices.where(NEGATIVE_PRICE).select(*PRICE_COLUMNS)


def negative_volume(prices: DataFrame) -> DataFrame:
    return prices.where(NEGATIVE_VOLUME).select(*PRICE_COLUMNS)


def high_below_low(prices: DataFrame) -> DataFrame:
    return prices.where(HIGH_BELOW_LOW).select(*PRICE_COLUMNS)


def cumulative_base(performance: DataFrame) -> DataFrame:
    return performance.where(NO_CUMULATIVE_BASE).select("symbol", "date", "close_price")


def repeated_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """(table_name, key_value, rows, distinct_rows) for keys held by two or more rows.

    Keys are counted first, so whole rows are compared only for those that repeat.
    """
    keys = keys or {t: TABLE_KEYS[t] for t in
                    ["stock_prices", "dim_metadata", "fundamentals", "macros", "news_sentiment"]}
    out = None
    for name, key in keys.items():
        df = tables[name]
        parts = [F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[c] == "date"
                 else F.col(c).cast("string") for c in key]
        repeats = df.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).count().where(F.col("count") > 1)
        held = df.join(repeats, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left_semi")
        grouped = (held.groupBy(*key)
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
                   .select(F.lit(name).alias("table_name"),
                           F.concat_ws("|", *parts).alias("key_value"), "rows", "distinct_rows"))
        out = grouped if out is None else out.unionByName(grouped)
    return out


# ---- the full suite -------------------------------------------------------------

# (model, column) pairs of the not-null checks over the staged views,
# the enriched model and the marts.
SUITE_NOT_NULL = {
    "stg_stock_prices": ["symbol", "date", "open_price", "high", "low", "close_price",
                         "volume", "loaded_at"],
    "stg_company_metadata": ["symbol", "company_name", "sector", "loaded_at"],
    "stg_fundamentals": ["symbol", "period_end_date", "metric", "loaded_at"],
    "stg_macro_indicators": ["series_id", "date", "value", "loaded_at"],
    "stg_news_sentiment": ["symbol", "date", "headline", "sentiment_score", "url", "loaded_at"],
    "prices_enriched": ["symbol", "date", "company_name", "sector", "close_price", "first_close"],
    "daily_performance": ["symbol_date", "symbol", "date", "company_name", "sector", "close_price"],
    "sector_volume_summary": ["sector", "date", "total_volume"],
    "fundamental_metrics": ["symbol", "period_end_date"],
    "macro_stock_context": ["symbol", "date", "sector", "daily_return", "close_price"],
    "sentiment_vs_returns": ["symbol", "date", "avg_sentiment_score", "headline_count"],
}
# Conditions that no row of a model may meet, by the name of the check.
SUITE_ROWS = {
    "stg_stock_prices": {"no_negative_prices": NEGATIVE_PRICE, "volume_not_negative": NEGATIVE_VOLUME,
                         "high_gte_low": HIGH_BELOW_LOW},
    "daily_performance": {"cumulative_return_base": NO_CUMULATIVE_BASE},
}
# Checks that fail on valid data (each symbol's first return; one article
# under two symbols), reported as warnings.
WARN_ONLY = {("macro_stock_context", "not_null", "daily_return"),
             ("stg_news_sentiment", "unique", "url")}


def row_failures(model: str) -> dict[str, Column]:
    """The number of rows of ``model`` that violate each check of single rows.

    Names are those of the check and, after a blank, of the column.  The counts may be
    aggregated, or observed while the model is written.
    """
    nulls = {f"not_null {c}": F.col(c).isNull() for c in SUITE_NOT_NULL[model]}
    rows = {check: F.expr(condition) for check, condition in SUITE_ROWS.get(model, {}).items()}
    return {name: F.count(F.when(bad, 1)).alias(name) for name, bad in (nulls | rows).items()}


def _row_checks(model: str, df: DataFrame, counted: dict[str, int] | None) -> DataFrame:
    """(model, check, column_name, failures) from ``counted``, or else from one pass over ``df``."""
    failures = row_failures(model)
    if counted is None:
        counts = df.agg(*failures.values())
    else:
        counts = df.sparkSession.range(1).select(*[F.lit(counted[name]).cast("long").alias(name) for name in failures])
    rows = [F.struct(F.lit(name.partition(" ")[0]).alias("check"),
                     F.lit(name.partition(" ")[2] or None).cast("string").alias("column_name"),
                     F.col(f"`{name}`").alias("failures")) for name in failures]
    return counts.select(F.lit(model).alias("model"), F.inline(F.array(*rows)))


def quality_report(models: dict[str, DataFrame], counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """All checks as (model, check, column_name, failures, severity, passed).

    ``models`` maps the names in ``SUITE_NOT_NULL`` to DataFrames.  ``counted`` has the
    ``row_failures`` of models for which they are known; those aren't read for them again.
    """
    counted = counted or {}

    def count_row(model, check, column, df):
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"), "failures")

    meta, perf = models["stg_company_metadata"], models["daily_performance"]
    parts = [
        *[_row_checks(m, models[m], counted.get(m)) for m in SUITE_NOT_NULL],
        count_row("stg_company_metadata", "unique", "symbol",
                  duplicated_values("stg_company_metadata", meta, "symbol")),
        count_row("stg_news_sentiment", "unique", "url",
                  duplicated_values("stg_news_sentiment", models["stg_news_sentiment"], "url")),
        count_row("daily_performance", "unique", "symbol_date",
                  duplicated_values("daily_performance", perf, "symbol_date")),
        perf.where(F.col("symbol").isNotNull())
            .join(meta.select("symbol").distinct(), "symbol", "left_anti")
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit("daily_performance").alias("model"), F.lit("relationships").alias("check"),
                    F.lit("symbol").alias("column_name"), "failures"),
        count_row("stg_company_metadata", "accepted_values", "sector",
                  meta.where(F.col("sector").isNotNull() & ~F.col("sector").isin(ACCEPTED_SECTORS))
                  .select("sector").distinct()),
    ]
    out = reduce(DataFrame.unionByName, parts)
    warn = F.lit(False)
    for m, c, col in WARN_ONLY:
        warn = warn | ((F.col("model") == m) & (F.col("check") == c) & (F.col("column_name") == col))
    return out.select("model", "check", "column_name", "failures",
                      F.when(warn, "warn").otherwise("error").alias("severity"),
                      (F.col("failures") == 0).alias("passed"))
