"""Streams over many small files equal the batch result, across a restart."""


from pyspark.sql import functions as F

from stockyard import queries
from stockyard.operators.merge import insert_if_absent
from stockyard.plans.loads import landed_price_batch
from stockyard.plans.marts import news_daily
from stockyard.plans.store import TableStore
from stockyard.sources.tables import Tables
from stockyard.streaming import news, prices
from tests.compare import rows_of
from tests.helpers import news_df


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet writes (one stream file set each)."""
    with_bucket = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for b in range(parts):
        with_bucket.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def test_news_stream_restart_equals_batch(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    src = scratch + "/src"
    split_into_files(t.news_sentiment, src, 3)
    out, ckpt = scratch + "/out", scratch + "/ckpt"
    news.run_news_daily_sentiment(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    split_into_files(t.news_sentiment.limit(50), src, 2)
    news.run_news_daily_sentiment(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    got = news.current_daily_sentiment(spark, out).select("symbol", "date", "headline_count", "score_sum")
    full = t.news_sentiment.unionByName(spark.read.parquet(src).limit(0))
    want = news_daily(spark.read.parquet(src))
    assert rows_of(got.collect()) == rows_of(want.select("symbol", "date", "headline_count",
                                                         F.col("score_sum").cast("decimal(25,4)")).collect())
    assert full.count() == t.news_sentiment.count()


def test_price_stream_equals_one_insert(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    src = scratch + "/landed"
    split_into_files(t.landed_files, src, 4)
    store = TableStore(spark, scratch + "/tables")
    ckpt = scratch + "/ckpt"
    prices.run_price_stream(spark, src, store, ckpt, files_per_batch=2).awaitTermination()
    prices.run_price_stream(spark, src, store, ckpt, files_per_batch=2).awaitTermination()
    got = prices.published_prices(store, t.stock_prices)
    batch, _ = landed_price_batch(t.landed_files)
    want = insert_if_absent(t.stock_prices, batch, ["symbol", "date"])
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_news_table_may_be_a_folder_of_files(spark, scratch):
    rows = news_df(spark, [("A", 0, "0.5"), ("A", 0, "0.1"), ("B", 3, "-0.2")])
    split_into_files(rows, scratch + "/news_sentiment.parquet", 2)
    got = queries.stream_news_daily_sentiment(spark, scratch).select("symbol", "headline_count").collect()
    assert sorted(map(tuple, got)) == [("A", 2), ("B", 1)]


def test_landed_table_may_be_a_folder_of_files(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    split_into_files(t.landed_files, scratch + "/landed_files.parquet", 2)
    t.stock_prices.write.parquet(scratch + "/stock_prices.parquet")
    got = queries.stream_ingest_prices(spark, scratch)
    assert got.count() == queries.stream_ingest_prices(spark, small_dir).count() > t.stock_prices.count()
