"""Running headline count and sentiment per symbol and publication day, as a stream.

The aggregation is stateful (state is kept in the checkpoint) and has no
watermark, so no row is dropped as late.  Each micro-batch's updated groups
are written to their own epoch folder with ``foreachBatch``; rewriting an
epoch on replay overwrites the same folder, so the sink is idempotent.  The
current result is, per key, the row of the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import exact_mean
from stockyard.operators.bars import latest_by
from stockyard.schemas import NEWS_SENTIMENT


def daily_sentiment_stream(stream: DataFrame) -> DataFrame:
    return stream.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("headline_count"),
        F.sum("sentiment_score").cast("decimal(25,4)").alias("score_sum"))


def run_news_daily_sentiment(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True,
                     file_glob: str | None = None):
    """Start (or resume) the stream over the Parquet files in the folder ``source``
    (only names matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(NEWS_SENTIMENT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    agg = daily_sentiment_stream(reader.parquet(source))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running values per (symbol, date) across the written epochs."""
    updates = spark.read.parquet(out_dir)
    latest = latest_by(updates, ["symbol", "date"], ["epoch"])
    return latest.select("symbol", "date", "headline_count", "score_sum",
                         exact_mean("score_sum", "headline_count").alias("avg_sentiment_score"))
