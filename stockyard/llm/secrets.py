"""Secret scans with a trigram inverted index.

Each rule is a regular expression.  The trigrams that every match must hold, case ignored,
make a Boolean query for it; the index has the documents of each such trigram, and only
documents that satisfy a rule's query are matched against its expression.  A rule that
demands no trigram is matched against every document.  Everything is built-in expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.columns import set_aside
from stockyard.llm.text import before, let, whole_text
from stockyard.session import scratch_dir


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs can't contain a match, so the length may stand in the expression.
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What each match of ``pattern`` holds in lower case: for every item of the list, all
    trigrams of at least one of its sets.  An empty list demands nothing.

    Literals, alternatives, groups and optional parts are followed as exact strings; any
    other part of the expression ends a string.
    """
    found: list[set[str]] = []

    def close(strings: set[str]) -> set[str]:
        found.append(strings)
        return {""}

    def read(items, strings: set[str]) -> set[str]:
        """The strings that may end here, after ``items``."""
        for kind, value in items:
            kind = str(kind)
            if kind == "LITERAL":
                options = {chr(value).lower()}
            elif kind == "SUBPATTERN":
                strings = read(value[3], strings)
                continue
            elif kind == "BRANCH":
                options = exact(value[1])
            elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
                options = exact([value[2]])
                options = options and options | {""}
            else:
                options = None
            if options is None or len(strings) * len(options) > 64:
                strings = close(strings)
                strings = strings if options is None else options
            else:
                strings = {a + b for a, b in product(strings, options)}
        return strings

    def exact(branches) -> set[str] | None:
        """All strings of some branches, or None if they aren't a few plain ones."""
        made: set[str] = set()
        for branch in branches:
            if any(str(kind) not in ("LITERAL", "MAX_REPEAT") or str(kind) == "MAX_REPEAT" and (
                    value[:2] != (0, 1) or any(str(k) != "LITERAL" for k, _ in value[2])) for kind, value in branch):
                return None
            before = len(found)
            made |= read(branch, {""})
            if len(found) > before:  # too many strings: none of one branch's parts is needed by all
                del found[before:]
                return None
        return made

    close(read(re._parser.parse(pattern), {""}))
    queries = [[{s[i:i + 3] for i in range(len(s) - 2)} for s in strings] for strings in found]
    return [q for q in queries if all(q)]


def trigram_index(docs: DataFrame, trigrams: list[str], key: Column, text: str = "text") -> DataFrame:
    """The postings: ``key`` of each document that holds ``trigram`` in lower case."""
    low = docs.select(key.alias("key"), F.lower(text).alias("low"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("low", t))
    return low.select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``key`` and ``rules``, the names of the rules whose query the document satisfies."""
    def satisfied(rule: SecretRule) -> Column:
        every = F.lit(True)
        for options in trigram_query(rule.pattern):
            some = F.lit(False)
            for needed in options:
                some = some | (F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(needed))))) == len(needed))
            every = every & some
        return F.when(every, F.lit(rule.name))

    indexed = [r for r in rules if trigram_query(r.pattern)]
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    return (held.select("key", F.array_compact(F.array(*map(satisfied, indexed))).alias("rules"))
            .where(F.size("rules") > 0))


def _parts(text: Column, rule: SecretRule) -> Column:
    """The text cut at the rule's matches: what lies between, each match, and whether it counts."""
    every = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return F.struct(F.split(text, rule.pattern, -1).alias("between"), every(0).alias("found"),
                    F.transform(every(rule.group), lambda x: F.length(x) >= rule.least).alias("counts"))


def _spans(text: Column, rule: SecretRule) -> Column:
    """``start`` and ``end`` of the rule's matches in code points."""
    def place(p: Column) -> Column:
        steps = F.transform(p["found"], lambda x, i: F.length(F.get(p["between"], i)) + F.length(x))
        starts = F.transform(before(steps), lambda s, i: s + F.length(F.get(p["between"], i)))
        spans = F.transform(starts, lambda s, i: F.when(F.get(p["counts"], i), F.struct(
            s.alias("start"), (s + F.length(F.get(p["found"], i))).alias("end"))))
        return F.array_compact(spans)

    return let(_parts(text, rule), place)


def _redacted(text: Column, rule: SecretRule) -> Column:
    return let(_parts(text, rule), lambda p: F.concat(F.array_join(F.transform(p["found"], lambda x, i: F.concat(
        F.get(p["between"], i), F.when(F.get(p["counts"], i), f"[{rule.name}]").otherwise(x))), ""),
        F.element_at(p["between"], -1)))


def _open(docs: DataFrame, rules: tuple[SecretRule, ...], text: str, doc_id: str) -> DataFrame:
    """``docs`` with ``_rules``, the indexed rules to try on each row.

    Rows are known by a hash of id and text: null and repeated ids do no harm, and repeated
    rows have one entry in the index.  An accidental match of hashes costs a needless try.
    """
    spark = docs.sparkSession
    key = F.xxhash64(doc_id, text)
    trigrams = sorted({t for r in rules for options in trigram_query(r.pattern) for s in options for t in s})
    if not trigrams:
        return docs.withColumn("_rules", F.array().cast("array<string>"))
    at = f"{scratch_dir(spark, 'secrets')}/candidates"
    candidates(trigram_index(docs, trigrams, key, text), rules).write.parquet(at)
    found = spark.read.parquet(at).select(F.col("key").alias("_key"), F.col("rules").alias("_rules"))
    return docs.withColumn("_key", key).join(found, "_key", "left").drop("_key")


def _tried(rule: SecretRule, text: Column) -> Column:
    if trigram_query(rule.pattern):
        return F.array_contains("_rules", rule.name)
    return text.rlike(rule.pattern)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one more column ``secrets``: structs of ``start``, ``rank`` (of the rule in
    ``rules``), ``end`` and ``name``, in this order; empty for null and clean texts.

    A rule's matches are its leftmost non-overlapping ones; those of different rules may
    overlap.  A column already named ``secrets`` is replaced.
    """
    docs, names = set_aside(docs, "secrets", text, doc_id)
    body = whole_text(text)

    def named(rule: SecretRule, rank: int) -> Column:
        return F.when(_tried(rule, body), F.transform(_spans(body, rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(rule.name).alias("name"))))

    found = [named(rule, rank) for rank, rule in enumerate(rules)]
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,name:string>>")
    return _open(docs, rules, text, doc_id).select(
        *docs.columns, F.sort_array(F.concat(*[F.coalesce(x, none) for x in found])).alias("secrets")).withColumnsRenamed(names)


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its rule's name in brackets.

    All rows stay, null texts as null; rules are applied in turn, each to what the last left.
    """
    docs, names = set_aside(docs, None, text, doc_id)
    opened = _open(docs, rules, text, doc_id)
    for rule in rules:
        body = F.col(text)
        opened = opened.withColumn(text, F.when(_tried(rule, body), _redacted(body, rule)).otherwise(body))
    return opened.select(*docs.columns).withColumnsRenamed(names)
