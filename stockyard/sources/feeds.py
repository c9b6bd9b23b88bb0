"""Parsers for landed feed documents.

Every parser takes the landed-files DataFrame (feed, path, fetched_at, body)
and returns the typed rows plus a quarantine of files that could not be
used, with the reason.  Validation of a document is done with array and map
functions on the document itself, before exploding, so no shuffle is needed
to decide whether a file is good: one document is one task's work and the
parallelism comes from the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import (is_json, json_keys, path_date, series_from_path,
                                         symbol_from_path, utc_date)
from stockyard.operators.bars import latest_by
from stockyard.schemas import (BAR_FIELDS, FACT_VALUE, FILINGS_PAYLOAD,
                               MACRO_PAYLOAD, MACRO_VALUE, NEWS_PAYLOAD, PRICE,
                               PRICE_PAYLOAD, PROFILE_PAYLOAD)

TIME_SERIES = "Time Series (Daily)"

# Filing concepts that are loaded, and the metric name each one becomes.
TRACKED_CONCEPTS = {
    "Revenues": "revenue",
    "NetIncomeLoss": "net_income",
    "EarningsPerShareDiluted": "eps_diluted",
    "LongTermDebt": "long_term_debt",
    "Assets": "total_assets",
}
# Filing forms that are loaded (exact, case-sensitive; amendments are dropped).
TRACKED_FORMS = ["10-K", "10-Q"]

# Top-level keys that mark an error body instead of data, in the order checked.
ERROR_KEYS = [("Information", "quota"), ("Note", "throttled"), ("Error Message", "invalid")]

QUARANTINE_COLUMNS = ["feed", "path", "fetched_at", "reason"]


@dataclass
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def _has_key(key: str) -> Column:
    return F.array_contains(F.col("_keys"), key)


def with_parsed(docs: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``docs`` with the column ``name``, for which each body is parsed once.

    Spark copies a plain column into every filter above it, but not what a generator returns."""
    return docs.select("*", F.explode(F.array(parsed)).alias(name))


def with_keys(landed: DataFrame) -> DataFrame:
    """Landed documents with ``_json``, whether the whole body is one JSON value, and ``_keys``, its
    top-level keys: null unless it is an object."""
    docs = with_parsed(landed, "_json", is_json("body"))
    return with_parsed(docs, "_keys", F.when(F.col("_json"), json_keys("body")))


def payload_status(feed_col: str = "feed") -> Column:
    """Triage of one landed document (expects ``with_keys``)."""
    ts = F.from_json(F.col("body"), PRICE_PAYLOAD)[TIME_SERIES]
    articles = F.from_json(F.col("body"), NEWS_PAYLOAD)["articles"]
    status = F.when(~F.col("_json"), "unreadable")
    for key, label in ERROR_KEYS:
        status = status.when(_has_key(key), label)
    status = status.when((F.col(feed_col) == "prices")
                         & (F.coalesce(F.size(ts), F.lit(0)) <= 0), "empty")
    status = status.when((F.col(feed_col) == "news")
                         & (F.coalesce(F.size(articles), F.lit(0)) <= 0), "empty")
    return status.otherwise("ok")


def classify_payloads(landed: DataFrame) -> DataFrame:
    """One row per landed document with its status: ok, unreadable, quota,
    throttled, invalid or empty."""
    return with_parsed(with_keys(landed), "status", payload_status()).select("feed", "path", "fetched_at", "status")


def unusable(landed: DataFrame, feed: str) -> DataFrame:
    """Documents of a feed that hold no data, with their status as the reason."""
    return classify_payloads(landed.where(F.col("feed") == feed)).where("status != 'ok'").select(
        "feed", "path", "fetched_at", F.col("status").alias("reason"))


def _quarantine(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("feed", "path", "fetched_at", reason.alias("reason"))


# ---- prices -----------------------------------------------------------------------

def _bar_fields_bad(v: Column) -> Column:
    checks = [v[name].isNull() for name in BAR_FIELDS[:4]]
    checks += [v[name].try_cast(PRICE).isNull() for name in BAR_FIELDS[:4]]
    checks += [v["5. volume"].isNull(), v["5. volume"].try_cast("bigint").isNull()]
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    return bad


def parse_prices(landed: DataFrame) -> Parsed:
    """Daily bars from every landed price document, symbol taken from the file name.

    A document with any missing field or non-numeric text gives no rows and
    is quarantined with its path and fetch time.
    """
    docs = with_parsed(landed.where((F.col("feed") == "prices") & is_json("body")), "ts",
                       F.from_json("body", PRICE_PAYLOAD)[TIME_SERIES]).where(F.col("ts").isNotNull())
    bad = (F.exists(F.map_keys("ts"), lambda k: F.try_to_date(k, "yyyy-MM-dd").isNull())
           | F.exists(F.map_values("ts"), _bar_fields_bad))
    docs = docs.withColumn("_bad", bad)
    rows = (docs.where(~F.col("_bad"))
            .select("path", "fetched_at", F.explode("ts").alias("k", "v"))
            .select(symbol_from_path("path").alias("symbol"),
                    F.to_date("k", "yyyy-MM-dd").alias("date"),
                    F.col("v")["1. open"].cast(PRICE).alias("open_price"),
                    F.col("v")["2. high"].cast(PRICE).alias("high"),
                    F.col("v")["3. low"].cast(PRICE).alias("low"),
                    F.col("v")["4. close"].cast(PRICE).alias("close_price"),
                    F.col("v")["5. volume"].cast("bigint").alias("volume"),
                    "path", "fetched_at"))
    quarantine = _quarantine(docs.where(F.col("_bad")), F.lit("bad_number"))
    return Parsed(rows, quarantine)


def latest_bars(parsed_rows: DataFrame) -> DataFrame:
    """One landed bar per (symbol, date): latest fetch, then greatest path."""
    ordered = latest_by(parsed_rows, ["symbol", "date"], ["fetched_at", "path"])
    return ordered.select("symbol", "date", "open_price", "high", "low", "close_price",
                          "volume", "fetched_at", "path")


# ---- profiles -----------------------------------------------------------------------

def parse_profiles(landed: DataFrame) -> Parsed:
    """Symbol, company name and sector per profile file (latest fetch per path).

    Rejected, in order: invalid JSON, quota and throttle bodies, and bodies
    without a non-empty Symbol.  Absent name or sector become empty strings.
    """
    docs = landed.where(F.col("feed") == "profile")
    docs = latest_by(docs, ["path"], ["fetched_at", "body"])
    docs = with_parsed(with_keys(docs), "_p", F.from_json("body", PROFILE_PAYLOAD))
    reason = (F.when(F.col("_keys").isNull(), "invalid")
              .when(_has_key("Information"), "quota")
              .when(_has_key("Note"), "throttled")
              .when(F.coalesce(F.col("_p.Symbol"), F.lit("")) == "", "no_symbol"))
    docs = docs.withColumn("_reason", reason)
    rows = docs.where(F.col("_reason").isNull()).select(
        F.col("_p.Symbol").alias("symbol"),
        F.coalesce(F.col("_p.Name"), F.lit("")).alias("company_name"),
        F.coalesce(F.col("_p.Sector"), F.lit("")).alias("sector"),
        "path", "fetched_at")
    return Parsed(rows, _quarantine(docs.where(F.col("_reason").isNotNull()), F.col("_reason")))


# ---- filings ------------------------------------------------------------------------

def _facts_of(gaap: Column, concepts: list[str] | None) -> Column:
    """All facts of a ``us-gaap`` map as an array of
    struct(concept, unit, end, val, form, filed, start).

    Null levels (a concept without units, a unit without facts) are dropped
    before flattening, so one odd concept cannot hide a document's facts.
    """
    entries = gaap
    if concepts is not None:
        entries = F.map_filter(gaap, lambda k, v: k.isin(concepts))

    def present(arr: Column) -> Column:
        return F.filter(arr, lambda a: a.isNotNull())

    def unit_facts(e: Column) -> Column:
        units = F.map_entries(e["value"]["units"])
        per_unit = F.transform(units, lambda u: F.transform(
            u["value"],
            lambda f: F.struct(e["key"].alias("concept"), u["key"].alias("unit"),
                               f["end"].alias("end"), f["val"].alias("val"),
                               f["form"].alias("form"), f["filed"].alias("filed"),
                               f["start"].alias("start"))))
        return F.flatten(present(per_unit))

    return F.flatten(present(F.transform(F.map_entries(entries), unit_facts)))


def _filing_docs(landed: DataFrame) -> DataFrame:
    docs = with_keys(landed.where(F.col("feed") == "filings"))
    return with_parsed(docs, "_gaap", F.from_json("body", FILINGS_PAYLOAD)["facts"]["us-gaap"])


def parse_company_facts(landed: DataFrame, concepts: dict[str, str] = TRACKED_CONCEPTS, starts: bool = False) -> Parsed:
    """One row per fact filed on an annual or quarterly form, of the ``concepts`` and under the metric names they map to.

    A kept fact with a missing or unparseable period end or value quarantines
    its whole file; facts on other forms are dropped before that check.  With
    ``starts``, ``start_date`` tells when a fact's period began (null if absent or bad).
    """
    docs = _filing_docs(landed)
    concept_map = F.create_map(*[x for k, v in concepts.items() for x in (F.lit(k), F.lit(v))])
    kept = F.filter(_facts_of(F.col("_gaap"), list(concepts)),
                    lambda f: f["form"].isin(TRACKED_FORMS))
    docs = with_parsed(docs.where(F.col("_keys").isNotNull()), "_facts", F.coalesce(
        kept, F.array().cast("array<struct<concept:string,unit:string,end:string,val:string,form:string,filed:string,start:string>>")))
    bad = F.exists("_facts", lambda f: F.try_to_date(f["end"], "yyyy-MM-dd").isNull()
                   | f["val"].try_cast(FACT_VALUE).isNull())
    docs = docs.withColumn("_bad", bad)
    rows = (docs.where(~F.col("_bad"))
            .select("path", "fetched_at", F.explode("_facts").alias("f"))
            .select(symbol_from_path("path").alias("symbol"),
                    F.to_date("f.end", "yyyy-MM-dd").alias("period_end_date"),
                    F.col("f.form").alias("form_type"),
                    concept_map[F.col("f.concept")].alias("metric"),
                    F.col("f.val").cast(FACT_VALUE).alias("value"),
                    F.col("f.unit").alias("unit"),
                    F.try_to_date("f.filed", "yyyy-MM-dd").alias("filed_date"),
                    *([F.try_to_date("f.start", "yyyy-MM-dd").alias("start_date")] if starts else []),
                    "path", "fetched_at"))
    unreadable = with_keys(landed.where(F.col("feed") == "filings")).where(F.col("_keys").isNull())
    quarantine = _quarantine(docs.where(F.col("_bad")), F.lit("bad_fact")).unionByName(
        _quarantine(unreadable, F.lit("unreadable")))
    return Parsed(rows, quarantine)


def filing_census(landed: DataFrame, concepts: dict[str, str] = TRACKED_CONCEPTS) -> DataFrame:
    """Facts per (concept, form) over every valid filing document, with whether
    they are kept and the metric name they load as."""
    docs = _filing_docs(landed).where(F.col("_keys").isNotNull())
    facts = docs.select(F.explode(_facts_of(F.col("_gaap"), None)).alias("f"))
    counts = facts.groupBy(F.col("f.concept").alias("concept"), F.col("f.form").alias("form")).agg(
        F.count(F.lit(1)).alias("facts"))
    concept_map = F.create_map(*[x for k, v in concepts.items() for x in (F.lit(k), F.lit(v))])
    kept = F.col("concept").isin(list(concepts)) & F.col("form").isin(TRACKED_FORMS)
    kept = F.coalesce(kept, F.lit(False))
    return counts.select("concept", "form", "facts", kept.alias("kept"),
                         F.when(kept, concept_map[F.col("concept")]).alias("metric"))


# ---- macro series ------------------------------------------------------------------

MISSING_MARKER = "."


def _macro_docs(landed: DataFrame) -> DataFrame:
    return (with_parsed(with_keys(landed.where(F.col("feed") == "macro")), "_obs",
                        F.from_json("body", MACRO_PAYLOAD)["observations"])
            .where(F.col("_keys").isNotNull() & F.col("_obs").isNotNull())
            .withColumn("series_id", series_from_path("path")))


def parse_macro_series(landed: DataFrame) -> Parsed:
    """series_id, date, value per observation; the '.' marker is dropped and a
    value that is neither the marker nor a number quarantines its file."""
    docs = _macro_docs(landed)
    bad = F.exists("_obs", lambda o: F.try_to_date(o["date"], "yyyy-MM-dd").isNull()
                   | (~o["value"].eqNullSafe(F.lit(MISSING_MARKER))
                      & o["value"].try_cast(MACRO_VALUE).isNull()))
    docs = docs.withColumn("_bad", bad)
    rows = (docs.where(~F.col("_bad"))
            .select("series_id", "path", "fetched_at", F.explode("_obs").alias("o"))
            .where(~F.col("o.value").eqNullSafe(F.lit(MISSING_MARKER)))
            .select("series_id", F.to_date("o.date", "yyyy-MM-dd").alias("date"),
                    F.col("o.value").cast(MACRO_VALUE).alias("value"), "path", "fetched_at"))
    return Parsed(rows, _quarantine(docs.where(F.col("_bad")), F.lit("bad_value")))


def macro_observation_counts(landed: DataFrame) -> DataFrame:
    """Per series, over its newest document: observations, kept, dropped and the
    date range of the kept ones."""
    docs = _macro_docs(landed).withColumn("_pd", path_date("path"))
    newest = latest_by(docs.select("series_id", "_pd", "fetched_at", "_obs"),
                       ["series_id"], ["_pd", "fetched_at"])
    kept = F.filter("_obs", lambda o: ~o["value"].eqNullSafe(F.lit(MISSING_MARKER)))
    kept_dates = F.transform(kept, lambda o: F.try_to_date(o["date"], "yyyy-MM-dd"))
    return newest.select(
        "series_id",
        F.size("_obs").cast("bigint").alias("observations"),
        F.size(kept).cast("bigint").alias("kept"),
        (F.size("_obs") - F.size(kept)).cast("bigint").alias("dropped"),
        F.array_min(kept_dates).alias("first_date"),
        F.array_max(kept_dates).alias("last_date"))


# ---- news ------------------------------------------------------------------------------

def _news_articles(landed: DataFrame) -> DataFrame:
    docs = (with_parsed(with_keys(landed.where(F.col("feed") == "news")), "_a",
                        F.from_json("body", NEWS_PAYLOAD)["articles"])
            .where(F.col("_keys").isNotNull() & F.col("_a").isNotNull()))
    return docs.select(symbol_from_path("path").alias("symbol"), "path", "fetched_at",
                       F.explode("_a").alias("a"))


def headline_reason() -> Column:
    """Why an article is dropped (or 'kept'), first rule that holds."""
    title, published = F.col("a.title"), F.col("a.publishedAt")
    return (F.when(title.isNull(), "no_title")
            .when(title == "", "empty_title")
            .when(title == "[Removed]", "removed")
            .when(published.isNull() | (published == ""), "no_date")
            .otherwise("kept"))


def parse_news(landed: DataFrame) -> DataFrame:
    """One row per usable article: symbol from the file name, publication date
    as written (first ten characters, never shifted through a time zone)."""
    arts = _news_articles(landed).where(headline_reason() == "kept")
    return arts.select(
        "symbol",
        F.try_to_date(F.substring("a.publishedAt", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("a.title").alias("headline"), F.col("a.source.name").alias("source"),
        F.col("a.url").alias("url"), "path", "fetched_at")


def headline_counts(landed: DataFrame) -> DataFrame:
    """Articles per symbol and keep/drop reason."""
    return (_news_articles(landed).groupBy("symbol", headline_reason().alias("reason"))
            .agg(F.count(F.lit(1)).alias("articles")))


def quarantine_report(landed: DataFrame) -> DataFrame:
    """Landed files each parser could not use, counted per feed, reason and UTC
    fetch day, beside the triage status counts of all documents."""
    parts = [parse_prices(landed).quarantine, parse_profiles(landed).quarantine,
             parse_company_facts(landed).quarantine, parse_macro_series(landed).quarantine]
    triage = classify_payloads(landed).where(F.col("status") != "ok").select(
        "feed", "path", "fetched_at", F.concat(F.lit("status:"), F.col("status")).alias("reason"))
    out = triage
    for p in parts:
        out = out.unionByName(p.select(*QUARANTINE_COLUMNS))
    return (out.groupBy("feed", "reason", utc_date("fetched_at").alias("fetch_day"))
            .agg(F.count(F.lit(1)).alias("files"), F.count_distinct("path").alias("paths")))
