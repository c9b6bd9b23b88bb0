"""Column-level building blocks, all built-in Spark expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Lower-case, then capitalise every letter that starts the text or follows a
    character other than a-z or 0-9; spaces and punctuation are kept.

    'REAL ESTATE & CONSTRUCTION' -> 'Real Estate & Construction',
    'OIL&GAS/NON-ENERGY' -> 'Oil&Gas/Non-Energy'.  Null stays null.
    """
    pieces = F.split(F.lower(col(c)), "(?<=[^a-z0-9])", -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                     F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def ratio_change(numerator, denominator, scale: int) -> Column:
    """numerator / denominator - 1, computed in exact decimals and rounded half
    away from zero to ``scale`` places; null when either side is null or the
    denominator is zero."""
    num, den = col(numerator), col(denominator)
    value = F.round(num / den - F.lit(1), scale)
    return F.when(den != 0, value).cast(DecimalType(20, scale))


def ratio(numerator, denominator, scale: int) -> Column:
    """numerator / denominator rounded half away from zero; null on a zero or null divisor."""
    num, den = col(numerator), col(denominator)
    return F.when(den != 0, F.round(num / den, scale)).cast(DecimalType(20, scale))


def exact_mean(sum_col, count_col) -> Column:
    """Mean as a double from an exact decimal sum and a count (null when empty)."""
    return F.when(col(count_col) > 0,
                  col(sum_col).cast(DoubleType()) / col(count_col).cast(DoubleType()))


def calendar_columns(date_col="date") -> list[Column]:
    """day, month, year, quarter, day_of_week (Monday 0) and ISO-8601 week."""
    d = col(date_col)
    return [
        F.dayofmonth(d).cast(IntegerType()).alias("day"),
        F.month(d).cast(IntegerType()).alias("month"),
        F.year(d).cast(IntegerType()).alias("year"),
        F.quarter(d).cast(IntegerType()).alias("quarter"),
        F.weekday(d).cast(IntegerType()).alias("day_of_week"),
        F.weekofyear(d).cast(IntegerType()).alias("week_of_year"),
    ]


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


# ---- landed file names ------------------------------------------------------

def file_name(path="path") -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def folder(path="path") -> Column:
    """The part of a path before the first '/' (empty when there is none)."""
    return F.regexp_extract(col(path), r"^([^/]*)/", 1)


def symbol_from_path(path="path") -> Column:
    """Text before the first '_' of the file name, as written."""
    return F.regexp_extract(file_name(path), r"^([^_]*)_", 1)


def series_from_path(path="path") -> Column:
    """File name up to its last '_' (the macro series id)."""
    return F.regexp_extract(file_name(path), r"^(.*)_[^_]*$", 1)


def path_date(path="path") -> Column:
    """The yyyy-MM-dd date that ends a dated file name, or null."""
    text = F.regexp_extract(file_name(path), r"_(\d{4}-\d{2}-\d{2})\.json$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def json_keys(body="body") -> Column:
    """Top-level keys of a JSON object; null for invalid JSON or a non-object."""
    return F.json_object_keys(col(body))


def is_json(body="body") -> Column:
    """Whether the whole text is one JSON value: it is one inside an array and inside an object."""
    text = col(body)
    return (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
            & F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())
