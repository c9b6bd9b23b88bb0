"""Words one edit apart, found by walking a trie level by level.

A state is a word and a candidate, which is the word with one letter replaced or inserted.  At
level d the first d letters of every candidate are known to begin some word.  Each level joins
the states, and the words themselves, with the trie's edges at that depth: a state follows the
edge of its next letter, and a word branches into the edges of all others.  An edge also names
the letters after it, so the join makes only states that have a future.  Where one word alone
lies beyond an edge, the state ends at once.  The states of a level are written before the next.
The depth is a column, not a literal: all levels then run the same generated code, compiled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.line_dedup import LOWER, UPPER
from stockyard.llm.text import whole_text
from stockyard.session import scratch_dir

LETTERS = r"A-Za-zÀ-ÿ"
AHEAD = 4  # letters that an edge names beyond its own


def letter_runs(docs: DataFrame, text: str = "text", least_length: int = 1) -> DataFrame:
    """``docs`` once for each unbroken run of Latin letters in the text, as ``word``, with A-Z in lower case.

    A text without letters, null included, gives no rows.  A column already named ``word`` is replaced.
    """
    runs = docs.select(*[c for c in docs.columns if c.lower() != "word"],
                       F.explode(F.split(whole_text(text), f"[^{LETTERS}]+")).alias("word")).where(F.length("word") >= least_length)
    # Most words are ASCII, for which the general function does the same and is much faster.
    ascii_only = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of distinct words that differ by one letter inserted, deleted or replaced.

    Each pair comes in both orders, once.  ``words`` has a column ``word``, without repeats or
    nulls.  The number of levels is the length of the longest beginning that two words share.
    """
    spark, at = words.sparkSession, scratch_dir(words.sparkSession, "spelling")
    word, letter, depth, one = F.col("word"), F.col("letter"), F.col("depth"), F.lit(1)
    begin = lambda c, more=0: F.substring(c, one, depth + more)
    rest = lambda c, n, upto=1 << 30: F.substring(c, depth + n, F.lit(upto))

    def ask(c: str, how: str, after: int) -> Column:
        """What to look up: ``c`` up to here, a letter in some relation to its next one, and what follows."""
        return F.struct(F.lit(how).alias("how"), begin(c).alias("node"), rest(c, 1, 1).alias("own"),
                        rest(c, after, AHEAD).alias("ahead"), rest(c, after).alias("tail"))

    # Each word grows into many states, so even a small table is dealt to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words.select("word", F.lit(0).alias("depth")).repartition(tasks, "word").write.parquet(f"{at}/words0")
    level, states, found = 0, None, []
    while True:
        here = spark.read.parquet(f"{at}/words{level}")
        if here.isEmpty():
            break
        longer = here.where(F.length("word") > depth)
        edges = (longer.groupBy("depth", begin("word").alias("node"), rest("word", 1, 1).alias("letter"), rest("word", 2, AHEAD).alias("ahead"))
                 .agg(F.count("*").alias("below"), F.min("word").alias("only"),
                      F.max(F.length("word") == depth + 1 + AHEAD).alias("ends")))
        # A letter is inserted only before a different one, so that each result has one way to it.
        asks = here.select("word", F.inline(F.array(ask("word", "replace", 2), ask("word", "insert", 1))))
        if states is not None:
            asks = asks.unionByName(states.where("not found").select("word", F.inline(F.array(ask("candidate", "follow", 2)))))
        fits = (F.when(F.col("how") == "follow", letter == F.col("own")).when(F.col("how") == "insert", letter != F.col("own"))
                .otherwise((F.col("own") != "") & (letter > F.col("own"))))
        candidate = F.concat("node", "letter", "tail")
        alone, last = F.col("below") == 1, F.length("tail") == AHEAD
        moved = asks.join(edges, ["node", "ahead"]).where(fits & F.when(alone, candidate == F.col("only")).otherwise(~last | F.col("ends")))
        level += 1
        moved.select("word", candidate.alias("candidate"), (alone | last).alias("found"), (depth + 1).alias("depth")).write.parquet(f"{at}/{level}")
        states = spark.read.parquet(f"{at}/{level}")
        found.append(states.where("found").select("word", F.col("candidate").alias("near")))
        # A word goes on as long as another one begins like it.
        shared = longer.groupBy(begin("word", 1).alias("child")).count().where("count > 1").select("child")
        longer.withColumn("child", begin("word", 1)).join(shared, "child", "left_semi").select(
            "word", (depth + 1).alias("depth")).write.parquet(f"{at}/words{level}")
    pairs = reduce(DataFrame.unionByName, found) if found else words.select("word", word.alias("near")).limit(0)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), word.alias("near")))


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Each word with its usual form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row for each occurrence of a ``word``; ``n`` counts them.  Words shorter or
    rarer than asked, and nulls, are left out.  The form is the most frequent word one edit away
    (of equals the first by code point) if it is at least ``ratio`` times as frequent; the root
    is where following forms ends, the word itself if it has none.  ``ratio`` must exceed 1.
    """
    spark, at = words.sparkSession, scratch_dir(words.sparkSession, "forms")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    counts = kept(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count), "counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= F.col("n") * F.lit(ratio)
    forms = kept(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")

    # A form is more frequent than its word, so chains end; each round doubles the steps taken.
    roots, step = kept(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step += 1
        longer = kept(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), f"roots{step}")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
