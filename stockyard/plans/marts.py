"""Staging views, the enriched intermediate model and the marts.

Models are functions from DataFrames to a DataFrame; writing them is left to
the caller (see ``build_marts`` in ``stockyard.plans.jobs``).  Calendar
attributes are computed from the date itself rather than joined from a date
dimension: the values are identical and no exchange is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampType

from stockyard.functions.columns import (calendar_columns, exact_mean, ratio,
                                         ratio_change, title_case)
from stockyard.operators.bars import daily_bars, profile_per_symbol
from stockyard.operators.indicators import (by_symbol, first_close,
                                            moving_average, rolling_stddev)
from stockyard.schemas import MACRO_VALUE
from stockyard.sources.feeds import latest_bars, parse_prices

# Macro series shown side by side in the marts, with their column names.
MACRO_COLUMNS = {
    "FEDFUNDS": "fed_funds_rate",
    "CPIAUCSL": "cpi",
    "T10Y2Y": "yield_curve_spread",
    "UNRATE": "unemployment_rate",
}

# Tracked filing metrics, in the order the wide model shows them.
METRICS = ["revenue", "net_income", "eps_diluted", "long_term_debt", "total_assets"]


def _loaded_at(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp().alias("loaded_at")
    return F.lit(loaded_at).cast(TimestampType()).alias("loaded_at")


# ---- staging views -----------------------------------------------------------

def stg_stock_prices(prices: DataFrame, loaded_at=None) -> DataFrame:
    return prices.select("*", _loaded_at(loaded_at))


def stg_company_metadata(dim_metadata: DataFrame, loaded_at=None) -> DataFrame:
    return dim_metadata.select("symbol", "company_name",
                               title_case("sector").alias("sector"), _loaded_at(loaded_at))


def stg_fundamentals(fundamentals: DataFrame, loaded_at=None) -> DataFrame:
    return fundamentals.select("*", _loaded_at(loaded_at))


def stg_macro_indicators(macros: DataFrame, loaded_at=None) -> DataFrame:
    return macros.select("series_id", "date", "value", _loaded_at(loaded_at))


def stg_news_sentiment(news: DataFrame, loaded_at=None) -> DataFrame:
    return news.select("*", _loaded_at(loaded_at))


# ---- price models ------------------------------------------------------------

def _enrich(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Final projection of the enriched model from bars carrying ``_prev`` and
    ``first_close``."""
    joined = bars.join(profiles, "symbol", "left")
    return joined.select(
        "symbol", "date", "open_price", "high", "low", "close_price", "volume",
        "company_name", "sector", *calendar_columns("date"),
        ratio_change("close_price", "_prev", 6).alias("daily_return"),
        "first_close")


def prices_enriched(prices: DataFrame, dim_metadata: DataFrame) -> DataFrame:
    """One row per bar with profile, calendar, six-place return and first close."""
    bars = daily_bars(prices)
    with_windows = bars.select(
        "*",
        F.lag("close_price").over(by_symbol()).alias("_prev"),
        first_close().alias("first_close"))
    return _enrich(with_windows, profile_per_symbol(dim_metadata, titled=True))


def prices_enriched_after(prices: DataFrame, dim_metadata: DataFrame, tails: DataFrame) -> DataFrame:
    """Enriched rows continuing existing series.

    ``prices`` holds only bars after each symbol's last enriched date;
    ``tails`` holds, per already enriched symbol, that date (``_mark``), its
    close (``_last``) and the series' first close (``_first``).  The first
    new bar of a series compares with ``_last``; symbols without a tail start
    a new series.  The result equals the same rows of a full rebuild.
    """
    bars = daily_bars(prices).join(tails, "symbol", "left")
    w = by_symbol()
    first_new = F.row_number().over(w) == 1
    prev = F.when(first_new, F.col("_last")).otherwise(F.lag("close_price").over(w))
    first = F.when(F.col("_mark").isNotNull(), F.col("_first")).otherwise(first_close())
    with_windows = bars.select("symbol", "date", "open_price", "high", "low", "close_price",
                               "volume", prev.alias("_prev"), first.alias("first_close"))
    return _enrich(with_windows, profile_per_symbol(dim_metadata, titled=True))


def performance_columns() -> list[Column]:
    """The columns of the performance mart, over rows of the enriched model."""
    return [
        F.concat(F.col("symbol"), F.lit("_"), F.date_format("date", "yyyy-MM-dd")).alias("symbol_date"),
        *map(F.col, ["symbol", "date", "company_name", "sector", "close_price", "daily_return"]),
        moving_average("close_price", 5).alias("sma_5"),
        moving_average("close_price", 20).alias("sma_20"),
        rolling_stddev("daily_return", 21).alias("volatility_21"),
        ratio_change("close_price", "first_close", 6).alias("cumulative_return")]


def daily_performance(enriched: DataFrame) -> DataFrame:
    """Per symbol and day: close, return, moving averages, volatility, cumulative return."""
    return enriched.select(*performance_columns())


def sector_volume_summary(enriched: DataFrame) -> DataFrame:
    """Total volume and unweighted mean daily return per sector and day."""
    agg = enriched.groupBy("sector", "date").agg(
        F.sum("volume").alias("total_volume"),
        F.sum("daily_return").alias("_s"), F.count("daily_return").alias("_n"))
    return agg.select("sector", "date", "total_volume",
                      exact_mean("_s", "_n").alias("avg_daily_return"))


def sector_return_correlation(enriched: DataFrame) -> DataFrame:
    """Pearson correlation of each symbol's daily returns with the mean return of its
    sector on the same days; null if there are under two or one side never changes.
    Symbols without a sector are a group of their own."""
    means = sector_volume_summary(enriched).select(
        F.col("sector").alias("_sector"), F.col("date").alias("_date"), F.col("avg_daily_return").alias("_mean"))
    both = enriched.join(means, (F.col("date") == F.col("_date")) & F.col("sector").eqNullSafe(F.col("_sector")))
    own = F.col("daily_return").cast("double")
    mean = F.when(own.isNotNull(), F.col("_mean"))
    per_symbol = both.groupBy("symbol", "sector").agg(
        F.count(own).alias("pairs"), F.covar_samp(own, mean).alias("_cov"),
        F.var_samp(own).alias("_own"), F.var_samp(mean).alias("_all"))
    return per_symbol.select("symbol", "sector", "pairs", F.when(
        (F.col("pairs") >= 2) & (F.col("_own") > 0) & (F.col("_all") > 0),
        F.col("_cov") / F.sqrt(F.col("_own")) / F.sqrt(F.col("_all"))).alias("correlation"))


# ---- filings -----------------------------------------------------------------

def filings_wide(fundamentals: DataFrame) -> DataFrame:
    """Five tracked metrics side by side per symbol, period end and form."""
    aggs = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS]
    tracked = F.when(F.col("metric").isin(METRICS), F.col("metric"))
    return fundamentals.groupBy("symbol", "period_end_date", "form_type").agg(
        *aggs, F.count_distinct(tracked).alias("metrics"))


def fundamental_metrics(fundamentals: DataFrame, dim_metadata: DataFrame) -> DataFrame:
    """Wide filings with growth against the previous filing and debt-to-assets.

    The growth compares each row with the previous row of the same symbol and
    form type, so for quarterly forms it is quarter on quarter.  Company name
    and sector are the raw profile values.
    """
    wide = filings_wide(fundamentals).drop("metrics")
    by_form = Window.partitionBy("symbol", "form_type").orderBy("period_end_date")
    wide = wide.withColumn("_prev_revenue", F.lag("revenue").over(by_form))
    profiles = profile_per_symbol(dim_metadata, titled=False)
    joined = wide.join(profiles, "symbol", "left")
    return joined.select(
        "symbol", "period_end_date", "form_type", *METRICS, "company_name", "sector",
        ratio_change("revenue", "_prev_revenue", 4).alias("revenue_yoy_growth"),
        ratio("long_term_debt", "total_assets", 4).alias("debt_to_assets"))


def true_yoy_growth(fundamentals: DataFrame, min_days: int = 358, max_days: int = 372) -> DataFrame:
    """Revenue growth against the same fiscal period one year earlier.

    The prior period is the row of the same symbol and form whose period end
    lies ``min_days``..``max_days`` before; if several, the one nearest to 365
    days, then the later.  Implemented as a bounded range window over the
    period end, so each row only sees its own symbol's prior-year rows.
    """
    rev = (fundamentals.groupBy("symbol", "period_end_date", "form_type")
           .agg(F.max(F.when(F.col("metric") == "revenue", F.col("value"))).alias("revenue")))
    rev = rev.withColumn("_day", F.unix_date("period_end_date"))
    frame = (Window.partitionBy("symbol", "form_type").orderBy("_day")
             .rangeBetween(-max_days, -min_days))
    candidates = F.collect_list(F.struct("period_end_date", "revenue", "_day")).over(frame)
    with_prior = rev.withColumn("_c", candidates)
    best = F.aggregate(
        F.col("_c"), F.lit(None).cast("struct<period_end_date:date,revenue:decimal(20,4),_day:int,dist:int>"),
        lambda acc, x: F.when(
            acc.isNull()
            | (F.abs(F.col("_day") - x["_day"] - 365) < acc["dist"])
            | ((F.abs(F.col("_day") - x["_day"] - 365) == acc["dist"]) & (x["_day"] > acc["_day"])),
            F.struct(x["period_end_date"].alias("period_end_date"), x["revenue"].alias("revenue"),
                     x["_day"].alias("_day"),
                     F.abs(F.col("_day") - x["_day"] - 365).alias("dist"))).otherwise(acc))
    out = with_prior.withColumn("_p", best)
    return out.where(F.col("revenue").isNotNull()).select(
        "symbol", "period_end_date", "form_type", "revenue",
        F.col("_p.period_end_date").alias("prior_period_end"),
        F.col("_p.revenue").alias("prior_revenue"),
        ratio_change("revenue", F.col("_p.revenue"), 4).alias("yoy_growth"))


# ---- macro context -----------------------------------------------------------

def macro_daily_wide(macros: DataFrame) -> DataFrame:
    """One row per observed date, the four indicators side by side, no fill."""
    aggs = [F.max(F.when(F.col("series_id") == s, F.col("value"))).cast(MACRO_VALUE).alias(c)
            for s, c in MACRO_COLUMNS.items()]
    return macros.groupBy("date").agg(*aggs)


def macro_stock_context(performance: DataFrame, macros: DataFrame) -> DataFrame:
    """Daily performance rows beside the indicators observed on exactly that date."""
    wide = macro_daily_wide(macros)
    return performance.select("symbol", "date", "sector", "daily_return", "close_price").join(
        wide, "date", "left").select(
        "symbol", "date", "sector", "daily_return", "close_price", *MACRO_COLUMNS.values())


def macros_as_of(dates: DataFrame, macros: DataFrame) -> DataFrame:
    """Each of the distinct ``dates`` with the last observation of every shown series up to it.

    Dates and observations of a series are ordered together and the last observation is carried
    forward; the rows are bounded by the calendar, not by the number of symbols.
    """
    series = list(MACRO_COLUMNS)
    obs = (macros.where(F.col("series_id").isin(series))
           .groupBy("series_id", "date").agg(F.max("value").alias("value")))
    grid = dates.select("date", F.explode(F.array(*[F.lit(s) for s in series])).alias("series_id"))
    events = (grid.select("series_id", "date", F.lit(None).cast(MACRO_VALUE).alias("value"),
                          F.lit(1).alias("_trade"))
              .unionByName(obs.select("series_id", "date", "value", F.lit(0).alias("_trade"))))
    carried = Window.partitionBy("series_id").orderBy("date", "_trade").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("asof", F.last("value", ignorenulls=True).over(carried))
            .where(F.col("_trade") == 1)
            .groupBy("date").pivot("series_id", series).agg(F.first("asof")))


def macro_asof_correlation(enriched: DataFrame, macros: DataFrame) -> DataFrame:
    """Pearson correlation of each symbol's daily returns with each macro series
    carried forward to the trading day.

    The as-of step runs on the distinct trading dates.  The result is joined
    back to the bars on the date, and one aggregation per symbol computes all
    four correlations.
    """
    series, asof = list(MACRO_COLUMNS), macros_as_of(enriched.select("date").distinct(), macros)
    pairs = enriched.select("symbol", "date", F.col("daily_return").cast("double").alias("r")).join(
        asof, "date", "inner")
    aggs = []
    for s in series:
        both = F.col("r").isNotNull() & F.col(s).isNotNull()
        x = F.when(both, F.col("r"))
        y = F.when(both, F.col(s).cast("double"))
        aggs += [F.count(x).alias(f"{s}__n"),
                 F.covar_samp(x, y).alias(f"{s}__cov"),
                 F.var_samp(x).alias(f"{s}__vx"),
                 F.var_samp(y).alias(f"{s}__vy")]
    per_symbol = pairs.groupBy("symbol").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("series_id"), F.col(f"{s}__n").alias("pairs"),
                 F.when((F.col(f"{s}__n") >= 2) & (F.col(f"{s}__vx") > 0) & (F.col(f"{s}__vy") > 0),
                        F.col(f"{s}__cov") / F.sqrt(F.col(f"{s}__vx") * F.col(f"{s}__vy")))
                 .alias("correlation"))
        for s in series]))
    return per_symbol.select("symbol", rows.alias("c")).select(
        "symbol", "c.series_id", "c.pairs", "c.correlation")


# ---- news ------------------------------------------------------------------------

def news_daily(news: DataFrame) -> DataFrame:
    """Headline count and exact score sum per symbol and publication day.

    Aggregating first keeps the later joins at one row per symbol-day even
    for a symbol that carries a large share of all headlines.
    """
    return news.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("headline_count"),
        F.sum("sentiment_score").alias("score_sum"))


def sentiment_vs_returns(news: DataFrame, performance: DataFrame) -> DataFrame:
    """News days beside the return of the same date and that of the bar after it.

    Both are dealt by symbol and put in order of date once."""
    bars = performance.where("symbol is not null and date is not null").select(
        "symbol", "date", F.struct("sector", "daily_return", "close_price").alias("_bar"))
    days = (news_daily(news).unionByName(bars, allowMissingColumns=True).repartition("symbol").groupBy("symbol", "date")
            .agg(*[F.max(c).alias(c) for c in ("_bar", "headline_count", "score_sum")]))
    after = F.expr("lead(_bar) ignore nulls over (partition by symbol order by date)")
    return days.withColumn("_next", after).where("headline_count is not null").select(
        "symbol", "date", exact_mean("score_sum", "headline_count").alias("avg_sentiment_score"), "headline_count", "_bar.*",
        F.when(F.col("_bar").isNotNull(), F.col("_next.daily_return")).alias("next_day_return"))


def news_next_trading_day(news: DataFrame, prices: DataFrame) -> DataFrame:
    """Headlines assigned to the symbol's first bar on or after their date.

    News is first reduced to one row per symbol and day.  Then bars and news
    days are dealt by symbol and put in order of date once.  What a bar is
    assigned is what has been published up to it less what had been up to the
    bar before, so no row looks ahead and nothing is joined or sorted again.
    Rows with no later bar are dropped.
    """
    daily = news.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("headline_count"), F.count("sentiment_score").alias("_scores"), F.sum("sentiment_score").alias("score_sum"))
    published = ["headline_count", "_scores", "score_sum"]
    bars = prices.select("symbol", "date", F.struct("volume", "close_price", "open_price", "high", "low").alias("_bar"))
    days = (daily.unionByName(bars, allowMissingColumns=True).repartition("symbol").groupBy("symbol", "date")
            .agg(F.max("_bar").alias("_bar"), *[F.max(c).alias(c) for c in published]))
    so_far = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = days.select("symbol", "date", "_bar", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in published]).where(
        "_bar is not null").select("symbol", "date", F.col("_bar.close_price").alias("close_price"), *published)
    before = lambda c: F.lag(c).over(by_symbol())
    rows = rows.select("symbol", "date", "close_price", before("close_price").alias("_prev"),
                       *[(F.col(c) - F.coalesce(before(c), F.lit(0))).alias(c) for c in published])
    rows = rows.withColumn("same_day_return", ratio_change("close_price", "_prev", 6))
    rows = rows.withColumn("next_day_return", F.lead("same_day_return").over(by_symbol()))
    return rows.where("headline_count > 0").select(
        "symbol", F.col("date").alias("trade_date"), "headline_count",
        F.when(F.col("_scores") > 0, exact_mean("score_sum", "headline_count")).alias("avg_sentiment_score"),
        "same_day_return", "next_day_return")


def sector_sentiment_daily(news: DataFrame, dim_metadata: DataFrame,
                           sector_summary: DataFrame) -> DataFrame:
    """Mean sentiment and headline count per title-cased sector and day, beside
    that sector's volume summary."""
    daily = news_daily(news)
    profiles = profile_per_symbol(dim_metadata, titled=True).select("symbol", "sector")
    by_sector = daily.join(profiles, "symbol", "left").groupBy("sector", "date").agg(
        F.sum("headline_count").alias("headline_count"), F.sum("score_sum").alias("score_sum"))
    joined = by_sector.join(sector_summary, by_sector["sector"].eqNullSafe(sector_summary["sector"])
                            & (by_sector["date"] == sector_summary["date"]), "left")
    return joined.select(by_sector["sector"], by_sector["date"], "headline_count",
                         exact_mean("score_sum", "headline_count").alias("avg_sentiment_score"),
                         "total_volume", "avg_daily_return")


# ---- distribution summaries ------------------------------------------------------

def return_quantiles_by_sector(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of daily returns per
    sector (rank error about n / accuracy), with the exact count."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    vals = enriched.where(F.col("daily_return").isNotNull())
    agg = vals.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", probs, accuracy).alias("q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("sector", "n", *[F.col("q")[i].cast(DecimalType(20, 6)).alias(nm)
                                       for i, nm in enumerate(names)])


def news_reach_approx(news: DataFrame, precision: int = 14) -> DataFrame:
    """Rows and approximate distinct articles and outlets per symbol and month.

    A sketch holds single values while they are few and 2 ** ``precision`` registers at most.
    """
    src = F.when(F.col("source") != "", F.col("source"))
    return news.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("url", precision)).alias("distinct_urls"),
        F.hll_sketch_estimate(F.hll_sketch_agg(src, precision)).alias("distinct_sources"))


# ---- reconciliation -----------------------------------------------------------------

def symbols_missing_profile(prices: DataFrame, dim_metadata: DataFrame,
                            landed_profiles: DataFrame) -> DataFrame:
    """Traded symbols with no stored profile, their row counts and date range,
    and whether a usable landed profile names them (upper-cased, trimmed)."""
    counts = prices.groupBy("symbol").agg(F.count(F.lit(1)).alias("price_rows"),
                                          F.min("date").alias("first_date"),
                                          F.max("date").alias("last_date"))
    missing = counts.join(dim_metadata.select("symbol").distinct(), "symbol", "left_anti")
    landed_syms = (landed_profiles.select(F.upper(F.trim("symbol")).alias("symbol")).distinct()
                   .withColumn("_landed", F.lit(True)))
    return missing.join(landed_syms, "symbol", "left").select(
        "symbol", "price_rows", "first_date", "last_date",
        F.coalesce(F.col("_landed"), F.lit(False)).alias("landed_profile"))


REVISED_COLUMNS = ["open_price", "high", "low", "close_price", "volume"]


def price_revisions(landed: DataFrame, prices: DataFrame) -> DataFrame:
    """Landed bars that disagree with the stored bar of the same symbol and date."""
    incoming = latest_bars(parse_prices(landed).rows)
    stored = daily_bars(prices)
    s = stored.alias("s")
    i = incoming.alias("i")
    joined = s.join(i, (F.col("s.symbol") == F.col("i.symbol")) & (F.col("s.date") == F.col("i.date")))
    changed = F.concat_ws(",", *[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}")), F.lit(c))
                                 for c in REVISED_COLUMNS])
    return joined.select(
        F.col("s.symbol").alias("symbol"), F.col("s.date").alias("date"),
        F.col("s.close_price").alias("stored_close"), F.col("i.close_price").alias("landed_close"),
        F.col("s.volume").alias("stored_volume"), F.col("i.volume").alias("landed_volume"),
        changed.alias("changed")).where(F.col("changed") != "")
