"""The price load as a stream over landed files.

Each micro-batch is parsed, bad files are quarantined, and the batch's bars
are merged into a ``landed_bars`` table keyed by (symbol, date) where the
latest fetch (then greatest path) wins; only the touched month partitions
are rewritten.  The published price table is the stored table plus the
landed bars of keys it does not hold, so existing rows always win.  Every
step is keyed and idempotent: replaying a micro-batch after a restart
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators.bars import latest_by
from stockyard.operators.merge import new_keys_only
from stockyard.plans.store import TableStore
from stockyard.schemas import LANDED_FILES, PRICE_COLUMNS
from stockyard.sources.feeds import QUARANTINE_COLUMNS, parse_prices, unusable

BAR_COLUMNS = PRICE_COLUMNS + ["fetched_at", "path"]


def merge_landed_batch(store: TableStore, landed_batch: DataFrame) -> None:
    parsed = parse_prices(landed_batch)
    q = parsed.quarantine.unionByName(unusable(landed_batch, "prices")).select(*QUARANTINE_COLUMNS).distinct()
    q = store.freeze("quarantined", q)  # else the documents are parsed twice
    if store.exists("quarantine"):
        q = new_keys_only(store.read("quarantine"), q, QUARANTINE_COLUMNS)
    store.append("quarantine", q)
    bars = latest_by(parsed.rows, ["symbol", "date"], ["fetched_at", "path"]).select(*BAR_COLUMNS)
    bars = store.freeze("stream_batch", bars)
    if not store.exists("landed_bars"):
        store.append("landed_bars", bars)
        return
    touched = store.rows_in_partitions_of("landed_bars", bars)
    merged = latest_by(touched.unionByName(bars), ["symbol", "date"], ["fetched_at", "path"])
    store.replace_partitions("landed_bars", merged.select(*BAR_COLUMNS))


def run_price_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True,
                     file_glob: str | None = None):
    reader = spark.readStream.schema(LANDED_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    landed = reader.parquet(source)
    writer = (landed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch_id: merge_landed_batch(store, batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def published_prices(store: TableStore, stored: DataFrame) -> DataFrame:
    """Stored prices plus streamed bars of keys not stored (existing rows win)."""
    if not store.exists("landed_bars"):
        return stored.select(*PRICE_COLUMNS)
    bars = store.read("landed_bars").select(*PRICE_COLUMNS)
    return stored.select(*PRICE_COLUMNS).unionByName(new_keys_only(stored, bars, ["symbol", "date"]))
