"""Columns that an operation carries along without reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, result: str | None, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but ``used`` under names of no meaning, and what they were called.

    An operation may then name its own columns as it likes; ``withColumnsRenamed`` of the second
    value undoes it.  A column already named ``result`` is left out.
    """
    docs, used = docs.drop(result) if result else docs, {u.lower() for u in used}
    names = {c if c.lower() in used else f"_column{i}": c for i, c in enumerate(docs.columns)}
    return docs.toDF(*names), {new: old for new, old in names.items() if new != old}
