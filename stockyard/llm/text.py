"""Words of a text as Spark expressions.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09-\\x0D``; every other character, no-break spaces included, belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"


def whole_text(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words in order, an empty array if there is none."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANK + "+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def before(values: Column, block: int = 256) -> Column:
    """For each value of an array, the sum of those before it.

    Sums of whole blocks come first, so long arrays take far fewer steps than their square.
    """
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    upto = lambda a, i: total(F.slice(a, F.lit(1), i))

    def sums(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(v) / block).cast("int"))
        blocks = F.transform(starts, lambda k: total(F.slice(v, k * block + 1, F.lit(block))))
        return let(let(blocks, lambda b: F.transform(b, lambda _, k: upto(b, k))), lambda b: F.transform(
            v, lambda _, i: F.get(b, F.floor(i / block).cast("int")) + total(
                F.slice(v, i - i % block + 1, i % block))))

    return let(values, sums)
