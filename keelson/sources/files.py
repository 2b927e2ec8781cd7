"""Plain file sources and sinks: CSV, text, Parquet, managed tables and files as records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, path: str, names=None, sep: str = ",", header: bool = False) -> DataFrame:
    """Read delimited text inferring column types; name columns by position when ``names``
    is given (otherwise from the header line or Spark's _c0, _c1, ...)."""
    df = spark.read.option("sep", sep).option("header", header).option("inferSchema", True).csv(path)
    return df.toDF(*names) if names else df


def csv_drop_malformed(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Read delimited text under a fixed schema, discarding rows that do not parse.

    Which rows are malformed depends on which columns the parser converts, and Spark prunes
    parser columns to those a query uses. The full-width parse is therefore materialized
    once (checkpointed into the shared checkpoint folder) before anything is projected, so
    every later query sees the same surviving rows."""
    df = spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "DROPMALFORMED").csv(path)
    return df.checkpoint(eager=True)


def text_scan(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line (column ``value``), as a batch or a streaming source."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def parquet_scan(spark: SparkSession, path: str, columns=None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_append(spark: SparkSession, df: DataFrame, name: str, fmt: str = "orc") -> tuple[int, int]:
    """Create or append to a managed table in the given format; returns the row counts
    before and after the append."""
    before = spark.table(name).count() if spark.catalog.tableExists(name) else 0
    df.write.format(fmt).mode("append").saveAsTable(name)
    after = spark.table(name).count()
    log.info("table %s: %d rows before, %d after", name, before, after)
    return before, after


def files_to_records(spark: SparkSession, path: str, key: str = "file") -> DataFrame:
    """Turn files into keyed records: one record per file keyed by its name, or one per line
    keyed by the 0-based line number within its file."""
    if key == "file":
        whole = spark.read.text(path, wholetext=True)
        return whole.select(F.col("_metadata.file_name").alias("key"), F.col("value"))
    return numbered_lines(spark, path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file's name and its 0-based number there (``key``).

    Large files are read in pieces by many tasks. A line's number is its place in its piece plus
    the lines of all earlier pieces, so only one row per piece is gathered and lines stay put."""
    # The id rises by one from line to line within a piece.
    piece = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), *piece, F.monotonically_increasing_id().alias("id"), "value"
    )
    pieces = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")
    shifts = pieces.select("file", "start", shift.alias("shift"))
    return lines.join(shifts, ["file", "start"]).select("file_name", (F.col("id") + F.col("shift")).cast("int").alias("key"), "value")


def frame_ingest(spark: SparkSession, data, schema: str | None = None) -> DataFrame:
    """Turn a pandas frame or a list of rows into a typed table (Arrow transfer for pandas).
    With a schema, columns are matched by name and cast to it; doubles and timestamps keep
    their precision. Meant for small reference tables that are joined with large ones."""
    df = spark.createDataFrame(data)
    if schema is None:
        return df
    target = spark.createDataFrame([], schema).schema
    return df.to(target)
