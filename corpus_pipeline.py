"""A corpus made ready for training: judged, deduplicated, redacted, mixed and packed.

Each stage is a function of the session, the documents that the stage before it kept, and
the folder of tables, and returns a DataFrame; its result is written and read again before
the next stage begins.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import mixing, packing, quality_rules, secrets, shingle_join
from stockyard.llm.queries import RANKS
from stockyard.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    # A row number keeps Spark from copying the measures into the filter, once for each use.
    judged = quality_rules.judge(docs).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("quality.kept and _row >= 0").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones.

    Rows without an id stay; of rows that repeat an id, all stay or none.
    """
    found = shingle_join.similar_documents(docs)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, as often as their source's share of the mix asks."""
    return mixing.repeat(mixing.mix(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))).drop("ids")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("secret scans", redact),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, from the ``documents`` in ``folder``."""
    docs, at = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
