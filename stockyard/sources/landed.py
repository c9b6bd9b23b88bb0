"""The raw landing table and snapshot selection over landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import (file_name, folder, path_date,
                                         series_from_path, utc_date)
from stockyard.operators.bars import latest_by
from stockyard.sources.feeds import payload_status, with_keys

RAW_COLUMNS = ["feed", "entity", "snapshot_date", "file_name", "fetched_at", "body"]


def raw_snapshots(landed: DataFrame) -> DataFrame:
    """Landed documents keyed by (feed, entity, UTC fetch day, file name); a later
    fetch on the same day replaces the earlier one (ties: greatest body).

    The entity is the folder of the path, except for macro files, which are
    keyed by their series id.  Feed is part of the key, so a price and a news
    document saved under the same path are both kept.
    """
    keyed = landed.select(
        "feed",
        F.when(folder("path") == "fred", series_from_path("path"))
         .otherwise(folder("path")).alias("entity"),
        utc_date("fetched_at").alias("snapshot_date"),
        file_name("path").alias("file_name"),
        "fetched_at", "body")
    return latest_by(keyed, ["feed", "entity", "snapshot_date", "file_name"],
                     ["fetched_at", "body"]).select(*RAW_COLUMNS)


def write_raw(raw: DataFrame, path: str) -> None:
    """Write the raw table partitioned by feed and snapshot date; only the
    partitions present in ``raw`` are replaced, so a rerun is idempotent."""
    (raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "snapshot_date").parquet(path))


PRICE_PATH = r"^([^/]+)/\1_(\d{4}-\d{2}-\d{2})\.json$"
PROFILE_PATH = r"^([^/]+)/\1_metadata\.json$"
ANY_SYMBOL_PATH = r"^([^/]+)/\1_[^/]*$"


def latest_snapshots(landed: DataFrame) -> DataFrame:
    """``newest_documents`` without the time of the profile."""
    return newest_documents(landed).drop("profile_fetched_at")


def newest_documents(landed: DataFrame) -> DataFrame:
    """Per symbol: the newest usable dated price document and the newest
    profile document, with ``missing`` when no price document is usable.

    Candidates need an anchored file name for their feed and a body that is
    data, so filings documents and error bodies are never chosen.
    """
    docs = with_keys(landed).withColumn("_status", payload_status())
    prices = (docs.where((F.col("feed") == "prices") & F.col("path").rlike(PRICE_PATH)
                         & (F.col("_status") == "ok"))
              .select(F.regexp_extract("path", PRICE_PATH, 1).alias("symbol"),
                      path_date("path").alias("_pd"), "fetched_at", "path"))
    best_price = latest_by(prices, ["symbol"], ["_pd", "fetched_at", "path"]).select(
        "symbol", F.col("path").alias("price_path"), F.col("fetched_at").alias("price_fetched_at"))
    symbol_text = F.get_json_object("body", "$.Symbol")
    profiles = (docs.where((F.col("feed") == "profile") & F.col("path").rlike(PROFILE_PATH)
                           & F.col("_keys").isNotNull()
                           & ~F.array_contains("_keys", "Information")
                           & ~F.array_contains("_keys", "Note")
                           & ~F.array_contains("_keys", "Error Message")
                           & (F.coalesce(symbol_text, F.lit("")) != ""))
                .select(F.regexp_extract("path", PROFILE_PATH, 1).alias("symbol"),
                        "fetched_at", "path"))
    best_profile = latest_by(profiles, ["symbol"], ["fetched_at", "path"]).select(
        "symbol", F.col("path").alias("profile_path"), F.col("fetched_at").alias("profile_fetched_at"))
    symbols = (landed.where(F.col("path").rlike(ANY_SYMBOL_PATH))
               .select(F.regexp_extract("path", ANY_SYMBOL_PATH, 1).alias("symbol")).distinct())
    out = symbols.join(best_price, "symbol", "left").join(best_profile, "symbol", "left")
    return out.select("symbol", "price_path", "price_fetched_at", "profile_path", "profile_fetched_at",
                      F.col("price_path").isNull().alias("missing"))


def resolve_cik(prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Ten-digit zero-padded registrant id per traded symbol.

    Tickers match case-insensitively; the listing with the smallest entry
    index wins.  Unmatched symbols get a null id and ``resolved`` false.
    """
    winners = (directory.groupBy(F.upper("ticker").alias("_u"))
               .agg(F.min(F.struct("entry_index", "cik_str")).alias("_w")))
    symbols = prices.select("symbol").distinct().withColumn("_u", F.upper("symbol"))
    joined = symbols.join(winners, "_u", "left")
    return joined.select(
        "symbol",
        F.when(F.col("_w").isNotNull(), F.format_string("%010d", F.col("_w.cik_str"))).alias("cik"),
        F.col("_w.entry_index").alias("entry_index"),
        F.col("_w").isNotNull().alias("resolved"))
