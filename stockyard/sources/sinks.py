"""Exports and bulk loads: JSON Lines, CSV reports, and table compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructType

# Declared character widths of the scored-headline table's text columns.
NEWS_WIDTHS = {"symbol": 10, "headline": 500, "source": 500, "url": 500}


def export_jsonl(df: DataFrame, path: str) -> None:
    """Write JSON Lines with yyyy-MM-dd dates, decimals as text and explicit nulls to
    a new folder (an existing folder is never replaced)."""
    text = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if isinstance(f.dataType, DecimalType)}
    (df.withColumns(text).write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "false").json(path))


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines by column name with a declared schema; any unreadable line
    or value of the wrong type fails the read."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").json(path))


def cut_to_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut string columns to their declared widths in characters."""
    return df.select(*[F.substring(F.col(c), 1, widths[c]).alias(c)
                       if c in widths and isinstance(df.schema[c].dataType, StringType)
                       else F.col(c) for c in df.columns])


def bulk_load_jsonl(spark: SparkSession, path: str, schema: StructType,
                    widths: dict[str, int] | None = None) -> DataFrame:
    """Bulk-load JSON Lines into table columns, cutting over-long strings.

    The result is lazy; the read fails as a whole on the first bad line, so
    writing it writes either every row or none.
    """
    return cut_to_widths(read_jsonl(spark, path, schema), widths or {})


def plain_number(c):
    """A double as plain decimal text: its own digits, no exponent, no trailing zeros."""
    text = F.col(c).cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d+)\.(\d+)E(-?\d+)$", group)
    digits, power = F.concat(part(2), part(3)), F.try_to_number(part(4), F.lit("S999")).cast("int")
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(part(1), F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."),
                     F.substring(digits, power + 2, F.length(digits)))
    plain = F.when(~F.contains(text, F.lit("E")), text).when(power < 0, small).otherwise(large)
    return F.regexp_replace(plain, r"\.0*$|(\.\d*?)0+$", "$1").alias(c)


def export_csv(df: DataFrame, path: str, order_by: list, single_file: bool = False) -> None:
    """Write an ordered CSV report with a header; nulls are empty fields,
    dates are yyyy-MM-dd and doubles are written in plain decimal notation.
    Range partitioning keeps the global order across part files; one file
    only when asked for.  Without ``order_by`` the rows keep the order they have.
    ``path`` must not exist yet."""
    cols = [plain_number(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
            for f in df.schema.fields]
    out = (df.orderBy(*order_by) if order_by else df).select(*cols)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists").option("header", "true").option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").option("emptyValue", "").csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV report read back as text columns."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": c, "type": "string", "nullable": True, "metadata": {}} for c in columns]})
    return spark.read.schema(schema).option("header", "true").csv(path)


def compact_table(spark: SparkSession, df: DataFrame, path: str, sort_by: list[str],
                  files: int | None = None) -> DataFrame:
    """Rewrite ``df`` at ``path`` range-partitioned and sorted by ``sort_by`` (so
    each file covers a narrow key range and row groups can be skipped), register
    it, and refresh its column statistics.  ``path`` must be a new folder; the
    source table is left as it is, so a reader can switch over once it is done."""
    out = df.repartitionByRange(files, *sort_by) if files else df.repartitionByRange(*sort_by)
    out.sortWithinPartitions(*sort_by).write.mode("errorifexists").parquet(path)
    name = f"compacted_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(name)
