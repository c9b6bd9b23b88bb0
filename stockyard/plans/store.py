"""Parquet tables below one root folder: append, replace touched partitions, rebuild.

Plain Parquet has no MERGE or DELETE, so keyed writes are expressed as:

* ``append``: new files next to the old ones (used after an anti join, so a
  rerun appends nothing);
* ``replace_partitions``: the merged rows of the touched partitions are first
  written to a staging folder, then copied over those partitions with
  dynamic partition overwrite, so the target is never read and overwritten
  by the same job;
* ``change_rows``: changed and removed rows of a model beside its table; readers
  see them in place of the rows they supersede, which stay unwritten until the
  next write of another kind, or the thirtieth of this one, joins the two;
* ``rebuild``: a whole table written to staging, then over the target.

A staged write counts as soon as its staging folder is complete and noted.  If
the copy is cut off, whoever uses the table next repeats it from the staging
folder first, so a table shows the state before a write or after it, nothing
between.  One process at a time may write to a table or open it after a stop.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockyard.operators.bars import latest_by
from stockyard.schemas import TABLE_SCHEMAS

PART = "part"
# Spark's name for the partition of null.
NO_PART = "__HIVE_DEFAULT_PARTITION__"
SEEDED, TAKEN, ALL_TAKEN = "seeded", "taken:", "all"
# Notes on a staged write: what it replaces, with the name of its staging folder.
WHOLE, PARTS, DONE = "whole:", "parts:", "done:"
# Note on changed rows: how often the table had been rebuilt, and their staging folder.
ROWS = "rows:"
# Batches of changed rows that a table may gather before they are joined to it.
MOST_CHANGES = 30


def month_part(date_col: str = "date") -> Column:
    """Partition by calendar month of a date key."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def year_part(date_col: str) -> Column:
    return F.year(F.col(date_col)).cast("string")


def bucket_part(*key: str, buckets: int = 32) -> Column:
    """Hash bucket of a key, for tables whose date is not part of the key."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("string")


# How each loaded table is laid out on disk; the partition derives from the key
# so a keyed replace touches only the partitions its batch maps to.
DEFAULT_LAYOUT = {
    "stock_prices": lambda: month_part("date"),
    "fundamentals": lambda: year_part("period_end_date"),
    "macros": lambda: year_part("date"),
    "news_sentiment": lambda: bucket_part("symbol", "url"),  # one symbol may have a large share of all
    "prices_enriched": lambda: bucket_part("symbol"),
    "daily_performance": lambda: bucket_part("symbol"),
    "landed_bars": lambda: month_part("date"),
}

# What names a row of each model that takes changed rows; a null is a value like others.
ROW_KEYS = {
    "prices_enriched": ["symbol", "date"],
    "daily_performance": ["symbol", "date"],
    "sector_volume_summary": ["sector", "date"],
    "fundamental_metrics": ["symbol", "period_end_date", "form_type"],
    "macro_stock_context": ["symbol", "date"],
    "sentiment_vs_returns": ["symbol", "date"],
}


class TableStore:
    """Parquet tables below ``root``.

    A table may also have a read-only *base*: existing rows kept where they
    already are (``seed``).  Appends go to the store's own folder beside it,
    so an incremental load never copies the table it extends.  A partition
    that the store has rewritten hides the base's rows of that partition, a
    rebuild hides them all.  Which ones is kept below ``_state``, so a later
    process that seeds the same base sees the same table.
    """

    def __init__(self, spark: SparkSession, root: str, layout: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = dict(DEFAULT_LAYOUT if layout is None else layout)
        self.bases: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _state(self, name: str):
        """The folder of a table's state files, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_state/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _marks(self, name: str) -> set[str]:
        folder, files = self._state(name)
        return {unquote(f.getPath().getName()) for f in files.listStatus(folder)} if files.exists(folder) else set()

    def _mark(self, name: str, *marks: str) -> None:
        folder, files = self._state(name)
        for mark in marks:
            files.create(self.spark._jvm.org.apache.hadoop.fs.Path(folder, quote(mark, safe="")), True).close()

    def _base(self, name: str) -> DataFrame | None:
        """The base's rows that the store has not taken over."""
        base = self.bases.get(name)
        taken = [m[len(TAKEN):] for m in self._marks(name) if m.startswith(TAKEN)] if base is not None else []
        return base.where(~self._part(name).isin(taken)) if taken else base

    def _part(self, name: str) -> Column:
        return F.coalesce(self.layout[name](), F.lit(NO_PART))

    def _staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}/{uuid.uuid4().hex[:12]}"

    def _settle(self, name: str) -> None:
        """Finish staged writes that a stopped process left half copied."""
        marks = self._marks(name)
        for mark in sorted(marks):
            if mark.startswith((WHOLE, PARTS)) and DONE + mark not in marks:
                self._finish(name, mark)

    def _finish(self, name: str, mark: str, sort_by: list[str] | None = None) -> None:
        """Copy a complete staging folder over the table; doing it twice changes nothing."""
        kind, stage = mark[:len(PARTS)], f"{self.root}/_staging/{name}/{mark[len(PARTS):]}"
        copy = self.spark.read.parquet(stage)
        if sort_by:
            copy = copy.sortWithinPartitions(*sort_by)
        self._write(name, copy, self.path(name), "overwrite", dynamic=kind == PARTS)
        if SEEDED in self._marks(name):
            self._mark(name, *([ALL_TAKEN] if kind == WHOLE else
                               [TAKEN + (r[0] or NO_PART) for r in copy.select(PART).distinct().collect()]))
        if kind == WHOLE:
            self.bases.pop(name, None)
        self._mark(name, DONE + mark)

    def _columns(self, name: str, df: DataFrame) -> list[str]:
        schema = TABLE_SCHEMAS.get(name)
        return [f.name for f in schema.fields] if schema else [c for c in df.columns if c != PART]

    def _own(self, name: str) -> DataFrame | None:
        """The store's own files of a table (declared schema when known, so an
        empty table reads as empty), or None when the folder does not exist."""
        self._settle(name)
        reader = self.spark.read
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            fields = list(schema.fields)
            if name in self.layout:
                fields.append(StructField(PART, StringType()))
            reader = reader.schema(StructType(fields))
        try:
            return reader.parquet(self.path(name))
        except AnalysisException:
            return None

    def exists(self, name: str) -> bool:
        return name in self.bases or self._own(name) is not None

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """The table if it exists, else an empty frame shaped like ``like``."""
        if self.exists(name):
            return self.read(name)
        return like.limit(0)

    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        schema = TABLE_SCHEMAS.get(name)
        if schema is None:
            return df.select(*[c for c in df.columns if c != PART])
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def read(self, name: str) -> DataFrame:
        """The table's rows with its declared columns (empty if never written)."""
        own = self._own(name)
        base = self._base(name)
        if own is None and base is None:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        if own is None:
            return self._typed(name, base)
        own = self._typed(name, own)
        rows = own if base is None else self._typed(name, base).unionByName(own)
        changes = self._changes(name)
        if changes is None:
            return rows
        same = [rows[k].eqNullSafe(changes[k]) for k in ROW_KEYS[name]]
        return rows.join(changes, same, "left_anti").unionByName(changes.where("not _gone").select(*rows.columns))

    def _change_notes(self, name: str) -> tuple[str, list[str]]:
        """How notes on changed rows begin since the last rebuild, and those that there are."""
        marks = self._marks(name) if name in ROW_KEYS else set()
        start = f"{ROWS}{sum(m.startswith(DONE + WHOLE) for m in marks)}:"
        return start, [m for m in marks if m.startswith(start)]

    def _changes(self, name: str) -> DataFrame | None:
        """The latest version of each row changed since the last rebuild."""
        notes = self._change_notes(name)[1]
        if not notes:
            return None
        rows = self.spark.read.parquet(*[f"{self.root}/_staging/{name}/{n.rpartition(':')[2]}" for n in notes])
        return latest_by(rows, ROW_KEYS[name], ["_batch"])

    def change_rows(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of those with their keys, or remove these where ``_gone``.

        The other rows are neither read nor written."""
        self._settle(name)
        start, notes = self._change_notes(name)
        stage = self._staging(name)
        rows.withColumn("_batch", F.lit(len(notes))).write.parquet(stage)
        self._mark(name, start + stage.rpartition("/")[2])
        if len(notes) + 1 >= MOST_CHANGES:
            self._join_changes(name)

    def _join_changes(self, name: str) -> None:
        """Write a table anew with its changed rows, if it has any."""
        if self._change_notes(name)[1]:
            self.rebuild(name, self.read(name))

    def _with_part(self, name: str, df: DataFrame) -> DataFrame:
        """The columns to write, dealt so that a partition gets few files, and a large one several."""
        part = self.layout.get(name)
        cols = self._columns(name, df)
        out = df.select(*cols)
        return out.withColumn(PART, part()).hint("rebalance", F.col(PART)) if part else out

    def _write(self, name: str, df: DataFrame, path: str, mode: str, dynamic: bool = False):
        writer = df.write.mode(mode)
        if name in self.layout:
            writer = writer.partitionBy(PART)
            if dynamic:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        self._settle(name)
        self._join_changes(name)
        self._write(name, self._with_part(name, df), self.path(name), "append")

    def rebuild(self, name: str, df: DataFrame, sort_by: list[str] | None = None,
                measures: dict[str, Column] | None = None) -> dict[str, int]:
        """Replace the whole table by ``df`` (which may read the table itself).

        ``measures`` are aggregates of its rows, taken in the pass that writes them and returned.
        """
        staged = self._with_part(name, df)
        if sort_by:
            staged = staged.sortWithinPartitions(*sort_by)
        seen = Observation()
        if measures:  # last in the plan, so that a task run again for a lost executor counts once
            staged = staged.observe(seen, *[m.alias(k) for k, m in measures.items()])
        if not self.exists(name):
            self._write(name, staged, self.path(name), "overwrite")
        else:
            stage = self._staging(name)
            staged.write.parquet(stage)
            self._commit(name, WHOLE + stage.rpartition("/")[2], sort_by)
        return seen.get if measures else {}

    def _commit(self, name: str, mark: str, sort_by: list[str] | None = None) -> None:
        """From the note on, the staged write counts, even if this process ends."""
        self._mark(name, mark)
        self._finish(name, mark, sort_by)

    def replace_partitions(self, name: str, merged: DataFrame) -> None:
        """Overwrite exactly the partitions present in ``merged``.

        ``merged`` must hold every row those partitions should keep; it may
        be computed from the table itself, since it is staged first.
        """
        if name not in self.layout:
            self.rebuild(name, merged)
            return
        stage = self._staging(name)
        self._with_part(name, merged).write.parquet(stage)
        self._join_changes(name)
        self._commit(name, PARTS + stage.rpartition("/")[2])

    def rows_in_partitions_of(self, name: str, batch: DataFrame) -> DataFrame:
        """Stored rows that share a partition with some batch row."""
        if name not in self.layout or not self.exists(name):
            return self.read(name)
        self._join_changes(name)
        # As many names as the batch has months, years or buckets: they prune the scan.
        parts = [r[0] for r in batch.select(self._part(name)).distinct().collect()]
        own, base = self._own(name), self._base(name)
        found = [] if base is None else [self._typed(name, base.where(self._part(name).isin(parts)))]
        if own is not None:
            held = F.col(PART).isin(parts)
            found.append(self._typed(name, own.where(held | F.col(PART).isNull() if NO_PART in parts else held)))
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def freeze(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging folder and read it back, cutting its lineage
        so later writes to the tables it was computed from cannot change it."""
        stage = self._staging(name)
        df.write.mode("overwrite").parquet(stage)
        return self.spark.read.parquet(stage)

    def seed(self, name: str, df: DataFrame) -> None:
        """Take ``df`` as the table's existing rows, in place and without copying.

        To be called by every process that uses the table, with the same rows.  A table
        that the store began without a base keeps to its own rows."""
        marks = self._marks(name)
        if ALL_TAKEN in marks or (SEEDED not in marks and self.exists(name)):
            return
        self._mark(name, SEEDED)
        self.bases[name] = df


# The six loaded tables of the warehouse.
WAREHOUSE_TABLES = ["stock_prices", "dim_date", "dim_metadata", "fundamentals", "macros",
                    "news_sentiment"]


def create_tables(store: TableStore, names: list[str] | None = None,
                  register: bool = False) -> list[str]:
    """Create each table that does not exist yet as an empty Parquet table with
    its declared schema (and layout); with ``register``, also name it in the
    session catalog.  Existing tables are left as they are.  Returns the
    names that were created."""
    created = []
    for name in names or WAREHOUSE_TABLES:
        if not store.exists(name):
            empty = store.spark.createDataFrame([], TABLE_SCHEMAS[name])
            store._write(name, store._with_part(name, empty), store.path(name), "overwrite")
            created.append(name)
        if register:
            store.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet "
                            f"LOCATION '{store.path(name)}'")
    return created


def table_columns(store: TableStore, names: list[str] | None = None) -> DataFrame:
    """A row for each table and column: its position, type and the table's number of rows."""
    parts = []
    for name in names or WAREHOUSE_TABLES:
        table = store.read(name)
        columns = F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(table.schema, 1)])
        parts.append(table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.explode(columns).alias("c"), "row_count")
            .select("table_name", "c.*", "row_count"))
    return reduce(DataFrame.unionByName, parts)
