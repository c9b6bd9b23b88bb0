"""Lines that many documents share, found by a sorted stream of line hashes.

Every long line becomes a hash with its document and place.  The hashes are dealt to tasks by
range and sorted by line, document and place, so that one pass sees a line's documents in
order.  The range covers the document too: a line that a third of all documents hold is spread
over as many tasks as its rows need.  Per task and line only a count and the last document go
further.  What comes back for a document is a bitmap of the lines to keep, never its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.text import BLANKS, whole_text
from stockyard.session import scratch_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = 64  # lines in one number of a bitmap


def line_key(line: Column) -> Column:
    """What makes two lines the same: no ASCII white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def keep_bitmaps(docs: DataFrame, least_length: int = 40, least_docs: int = 5, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """``doc``, ``body`` (hash of the text) and ``keep`` for each document that loses lines.

    A line whose key has ``least_length`` code points or more and stands in ``least_docs``
    documents or more stays only in that with the largest id, there as often as it occurs.
    ``keep`` maps the number of 64 lines to a bit for each, set if the line stays; where it has
    no entry all lines stay.  Repeated rows (same id, same text) count as one document, null
    ids as the smallest, all null ones as one.
    """
    spark, at = docs.sparkSession, scratch_dir(docs.sparkSession, "lines")
    body = whole_text(text)
    key = line_key(F.col("text"))
    lines = (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(body).alias("body"),
                         F.posexplode(F.split(body, "\n")).alias("place", "text"))
             .where(F.length(key) >= least_length)
             .select(F.xxhash64(key).alias("line"), F.hash(key).alias("check"), "doc", "body", "place"))

    # Range and order serve the window too: it streams through the sorted rows as they are.
    order = Window.partitionBy("line", "check", "doc").orderBy("body", "place")
    (lines.repartitionByRange("line", "check", "doc").sortWithinPartitions("line", "check", "doc", "body", "place")
     .select("*", (F.row_number().over(order) == 1).cast("long").alias("first"), F.spark_partition_id().alias("part"))
     .write.parquet(f"{at}/sorted"))
    lines = spark.read.parquet(f"{at}/sorted")

    runs = lines.groupBy("part", "line", "check").agg(F.sum("first").alias("docs"), F.max("doc").alias("last"))
    shared = (runs.groupBy("line", "check").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"),
                                                F.collect_list("part").alias("parts"))
              .where(F.col("docs") >= least_docs).select("line", "check", "last", F.explode("parts").alias("part")))
    shared.write.parquet(f"{at}/shared")
    dropped = (lines.join(spark.read.parquet(f"{at}/shared"), ["part", "line", "check"])
               .where(~F.col("doc").eqNullSafe(F.col("last"))))
    bits = dropped.groupBy("doc", "body", F.floor(F.col("place") / WORD).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, place % {WORD})")).alias("bits"))
    bits.groupBy("doc", "body").agg(F.map_from_entries(F.collect_list(
        F.struct("word", F.bitwise_not("bits")))).alias("keep")).write.parquet(f"{at}/bitmaps")
    return spark.read.parquet(f"{at}/bitmaps")


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines of an array whose bit is set."""
    def part(word: Column) -> Column:
        bits = F.coalesce(F.element_at(keep, word), F.lit(-1).cast("long"))
        own = F.slice(lines, word * WORD + 1, F.lit(WORD))
        return F.when(bits == -1, own).otherwise(F.filter(own, lambda _, i: F.getbit(bits, i) == 1))

    words = F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / WORD).cast("int"))
    return F.when(keep.isNull(), lines).otherwise(F.flatten(F.transform(words, part)))


def drop_shared_lines(docs: DataFrame, least_length: int = 40, least_docs: int = 5, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one more column ``lines``: ``n_lines`` (before), ``n_dropped`` and ``kept``, the text left.

    See ``keep_bitmaps`` for the lines that go.  A null or empty text is one empty line and
    stays empty.  A column already named ``lines`` is replaced.
    """
    rest = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() != "lines"]
    bitmaps = keep_bitmaps(docs, least_length, least_docs, text, doc_id)
    body = whole_text(f"d.`{text}`")
    lines = F.split(body, "\n")
    gone = F.aggregate(F.map_values("b.keep"), F.lit(0).cast("long"), lambda n, bits: n + WORD - F.bit_count(bits))
    return docs.alias("d").join(
        bitmaps.alias("b"), F.col(f"d.`{doc_id}`").eqNullSafe(F.col("b.doc")) & (F.xxhash64(body) == F.col("b.body")), "left").select(
        *rest, F.struct(F.size(lines).cast("long").alias("n_lines"), F.coalesce(gone, F.lit(0).cast("long")).alias("n_dropped"),
                        F.when(F.col("b.keep").isNull(), body).otherwise(
                            F.array_join(kept_lines(lines, F.col("b.keep")), "\n")).alias("kept")).alias("lines"))
