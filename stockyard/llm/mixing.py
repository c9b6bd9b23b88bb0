"""Mixing sources to target weights by capped water-filling.

Every source is to supply a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own size; what such a source cannot supply is shared among the
others by weight.  A source's target then says how often its documents are repeated:
whole repetitions for all, one more for a seeded choice of them, and a part of one for the
few documents at the border of that choice, so that the words taken meet the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.columns import set_aside
from stockyard.llm.text import whole_text, words
from stockyard.session import scratch_dir

# Documents of a source are put in this many seeded slots; one slot at most is taken in part.
SLOTS = 4096


def source_targets(sizes: DataFrame, max_epochs: float = 3.0, share: float = 1.0) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``, ``weight``).

    The mix holds ``share`` times all words.  Water-filling has a closed form: sources are
    clamped in the order of cap to weight, each as long as the level that the remaining
    words and weights allow is above its cap.  One row per source is all that meets in a
    task here.  A source without words, or without weight, gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.try_divide(cap, F.col("weight")).asc_nulls_last(), "source")
    every = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(every) * F.lit(float(share)) - before, left)
    # Past the first source under its cap the level stays where it is.
    levels = sizes.select("*", cap.alias("_cap"), level.alias("_level"), F.row_number().over(order).alias("_n"))
    first = F.min(F.when(F.col("_level") * F.col("weight") < F.col("_cap"), F.struct("_n", "_level"))).over(every)
    target = F.when(F.col("weight") <= 0, 0.0).otherwise(
        F.least("_cap", F.coalesce(first["_level"] * F.col("weight"), F.col("_cap"))))
    return levels.select(*sizes.columns, target.alias("target"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sources`` with a ``weight`` each: the given ones in turn, by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, rank % len(weights)))


def mix(docs: DataFrame, weigh=repeating_weights, max_epochs: float = 3.0, share: float = 1.0,
        seed: int = 0, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one more column ``mix``: ``size`` (words), ``source_size``, ``target`` (words
    of the source in the mix) and ``taken`` (words of this document in the mix, repeats counted).

    ``weigh`` adds ``weight`` to a table of ``source`` and ``source_size``.  Null is a source of
    its own.  A text without words, null included, has size 0 and is taken 0 times.  Rows with
    the same id and text share a slot and so their fate.  The choice depends on the seed and on
    the rows alone, so reruns agree.  A column already named ``mix`` is replaced.
    """
    spark = docs.sparkSession
    docs, names = set_aside(docs, "mix", text, source, doc_id)
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(SLOTS))
    sized = docs.select("*", F.size(words(whole_text(text))).cast("long").alias("_size"), slot.alias("_slot"))
    slots = sized.groupBy(F.col(source).alias("source"), "_slot").agg(F.sum("_size").alias("_words"))
    at = f"{scratch_dir(spark, 'mix')}"
    slots.write.parquet(f"{at}/slots")
    slots = spark.read.parquet(f"{at}/slots")

    totals = weigh(slots.groupBy("source").agg(F.sum("_words").alias("source_size")))
    plan = source_targets(totals, max_epochs, share).withColumn(
        "_epochs", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = plan.withColumn("_whole", F.floor("_epochs")).withColumn(
        "_extra", F.col("target") - F.col("_whole") * F.col("source_size"))
    # How much of each slot the further repetition takes: all, a part or nothing.
    upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_slot"))
    border = (slots.withColumn("_upto", upto).join(
                  plan.select(F.col("source").alias("_s"), "_extra"), F.col("source").eqNullSafe(F.col("_s")))
              .where((F.col("_upto") > F.col("_extra")))
              .groupBy("source").agg(F.min(F.struct("_slot", F.try_divide(
                  F.col("_extra") - (F.col("_upto") - F.col("_words")), F.col("_words")).alias("part"))).alias("_border")))
    plan = plan.join(border.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    # Written, the plan has a known size: Spark sends it to all tasks only if it is small.
    plan.select(F.col("source").alias("_from"), "source_size", "target", "_whole", "_border").write.parquet(f"{at}/plan")
    plan = spark.read.parquet(f"{at}/plan")

    size, part = F.col("_size"), F.col("_border.part")
    more = (F.when(F.col("_border").isNull() | (F.col("_slot") < F.col("_border._slot")), size)
            .when(F.col("_slot") == F.col("_border._slot"), F.round(size * part)).otherwise(0))
    more = F.when(F.col("_whole") >= max_epochs, 0).otherwise(more)
    taken = (F.col("_whole") * size + more).cast("long")
    return sized.join(plan, F.col(source).eqNullSafe(F.col("_from")), "left").select(
        *docs.columns,
        F.struct(size.alias("size"), "source_size", "target", taken.alias("taken")).alias("mix")).withColumnsRenamed(names)


def repeat(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` as often as their words were taken, without the column ``mix``.

    Texts stay whole: where the last repetition was taken in part, it is made if that is at least
    half of the text.  A document without words has none to take and stays once.
    """
    times = F.coalesce(F.round(F.try_divide("mix.taken", "mix.size")), F.lit(1)).cast("int")
    again = F.explode(F.array_repeat(F.lit(0), times))
    return mixed.select(*[F.col(f"`{c}`") for c in mixed.columns if c != "mix"], again.alias("mix")).drop("mix")
