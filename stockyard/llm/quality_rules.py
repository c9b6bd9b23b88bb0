"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one measure of a text.  The measures and all rules become
built-in expressions of a single ``select``, so the texts are read once, nothing is
shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.columns import set_aside
from stockyard.llm.text import BLANKS, let, whole_text, words

# The commonest function words of these languages, in this order.
LANGUAGES = ("en", "fr", "es", "de")
STOP_WORDS = """
a and are as at be by for from has he in is it of on or that the this to was were which with
au ce dans des du elle en est et il la le les mais ne on ou par pas pour que qui se sur un une
al como con de del el es esta las lo los no por se su una y
auf das dem den der die ein eine er es im ist mit nicht sich sie und von war zu
""".split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; a missing bound holds always."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# The first two are absolute; a text that breaks them has ``base_failed``.
BASE_RULES = (
    Rule("enough_words", "n_words", low=50),
    Rule("little_repetition", "repeat_ratio", high=0.5),
)
RULES = (
    Rule("word_length", "mean_word_chars", low=2.5, high=12),
    Rule("few_symbols", "symbol_ratio", high=0.03),
    Rule("few_repeated_lines", "dup_line_ratio", high=0.4),
    Rule("running_text", "stop_word_ratio", low=0.02),
)


def _window_hashes(w: Column) -> Column:
    """A 64-bit hash of each three-word window."""
    last = F.size(w) - 3
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))


def _repeated_words(h: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice.

    If all window hashes differ, which a hash set tells, no word counts.  Else they are
    sorted with their positions, equal neighbours give the repeated windows, and each of
    these, in text order, adds the words that the one before it did not cover: n log n steps
    for a text of n words.
    """
    def starts(s: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
        twice = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(x - F.get(at, k - 1), F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(h)) < F.size(h), let(let(placed, starts), covered)).otherwise(0)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``_measures`` of the counts that the rules use.

    Words, lines and window hashes are columns of their own on the way, so each is computed
    once and what reads them runs in generated code.
    """
    lines = F.filter(F.split(F.col("_text"), "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    split = (docs.withColumn("_text", whole_text(text))
             .withColumns({"_words": words(F.col("_text")), "_lines": lines})
             .withColumn("_windows", _window_hashes(F.col("_words"))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.size(F.split(F.col("_text"), r"[#*$%&|<>]", -1)) - 1,
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_lines": F.size("_lines"),
        "n_repeat_words": _repeated_words(F.col("_windows")),
        "n_stop_words": F.size(F.filter("_words", lambda x: x.isin(STOP_WORDS))),
    }
    return split.withColumn("_measures", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])).drop(
        "_text", "_words", "_lines", "_windows")


def _ratio(m: Column, part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))


def _passes(rule: Rule, value: Column) -> Column:
    tests = [value >= rule.low] * (rule.low is not None) + [value <= rule.high] * (rule.high is not None)
    passed = F.lit(True)
    for test in tests:
        passed = passed & test
    return passed


def judge(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES,
          text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with one more column ``quality``: the measures, ``base_failed``, ``kept`` and
    ``broken``, the names of the broken rules.

    Null and white-space texts have no word, so they break the first base rule.  Rows are
    judged one by one: repeated rows and ids get the same verdict.  A column of ``docs``
    that is already named ``quality`` is replaced.

    If there is a column ``lang`` of language codes (``en``, ``en-GB``), the share of function
    words counts only for texts in one of ``LANGUAGES`` or without a code.
    """
    docs, names = set_aside(docs, "quality", text, lang)
    listed = F.lit(True)
    if lang.lower() in [c.lower() for c in docs.columns]:
        listed = F.coalesce(F.lower(F.get(F.split(lang, "[-_]"), F.lit(0))).isin(*LANGUAGES), F.lit(True))
    m = F.col("_measures")
    values = {
        "n_words": m["n_words"],
        "repeat_ratio": _ratio(m, "n_repeat_words", "n_words"),
        "mean_word_chars": _ratio(m, "word_chars", "n_words"),
        "symbol_ratio": _ratio(m, "n_symbols", "word_chars"),
        "dup_line_ratio": _ratio(m, "n_dup_lines", "n_lines"),
        "stop_word_ratio": F.when(listed, _ratio(m, "n_stop_words", "n_words")),  # null breaks no rule
    }
    broken = lambda table: F.array_compact(F.array(*[
        F.when(~_passes(r, values[r.measure]), F.lit(r.name)) for r in table]))
    failed = F.size(broken(base)) > 0
    return with_measures(docs, text).select(
        *docs.columns,
        F.struct(m.alias("measures"), failed.alias("base_failed"),
                 (~failed & (F.size(broken(rules)) == 0)).alias("kept"),
                 F.concat(broken(base), broken(rules)).alias("broken")).alias("quality")).withColumnsRenamed(names)
