"""The operations with production settings, each over its whole table in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import (line_dedup, mixing, near_vectors, packing, quality_classifier, quality_rules, repeated_passages,
                           secrets, shingle_join, suffix_tree_lm, token_counts, whitening)

RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _remainder(divisor: int) -> Column:
    """A fixed split of documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(
        F.col("label").isNotNull()).dropDuplicates(["doc_id"])
    model = quality_classifier.fit(docs.where(_remainder(4) != 2), labels.where(_remainder(4) != 2))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _ranks())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), _ranks())).drop("ids")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, and all spans in code points."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = [r.name for r in secrets.BASE_RULES]
    only = lambda *names: F.filter("secrets", lambda s: s["name"].isin(*names))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(only(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(only(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and the verdict."""
    judged = quality_rules.judge(_table(spark, folder, "documents"))
    count = lambda name: F.col(f"quality.measures.{name}").alias(name)
    return judged.select("doc_id", *map(count, ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         "quality.base_failed", "quality.kept", "quality.broken")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "mix.*")


def join_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, learned from all outside the held-out tenth."""
    held = F.coalesce(_remainder(10) == 0, F.lit(False))
    scored = suffix_tree_lm.score_texts(_table(spark, folder, "documents"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice or more."""
    return repeated_passages.remove_repeated(_table(spark, folder, "documents")).drop("kept")


def join_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four greatest principal components, with unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long lines that five documents or more share."""
    found = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
