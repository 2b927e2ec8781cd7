"""Warehouse loads and exports of vendor bars: selective loads, partition overwrites,
sorted ORC exports, CSV appends, JDBC copies and split-column histograms."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.quotes import row_count

log = logging.getLogger(__name__)

# Vendor bar columns -> warehouse-safe names, in the warehouse table's column order.
WAREHOUSE_NAMES = {
    "ticker": "ticker",
    "date": "trade_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "adj_close": "adj_close_price",
    "volume": "volume",
    "snapshot_date": "snapshot_date",
}


def market_slice(bars: DataFrame, tickers, start, end, columns) -> DataFrame:
    """Rows of the listed tickers within [start, end], only the listed columns. ``isin`` and
    the range become scan filters on the bars files."""
    out = bars
    if tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out.select(*columns)


def conform_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename to warehouse-safe names and order columns like the target table."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()])


def market_data_load(spark: SparkSession, bars: DataFrame, table_path: str, tickers=None, start=None, end=None) -> DataFrame:
    """Append the chosen vendor bars to the warehouse bars table (created by the first
    append), under warehouse-safe names; logs the row counts before and after."""
    rows = conform_columns(market_slice(bars, tickers, start, end, list(WAREHOUSE_NAMES)), WAREHOUSE_NAMES)
    before = row_count(spark, table_path)
    rows.write.mode("append").parquet(table_path)
    after = row_count(spark, table_path)
    log.info("bars table %s: %d rows before, %d after", table_path, before, after)
    return rows


def partition_overwrite(df: DataFrame, path: str, by: list[str], flag: str = "load_flag", value: str = "Y") -> None:
    """Flag the loaded rows, put partition columns last and replace only the partitions
    present in ``df`` (dynamic partition overwrite); other partitions stay untouched."""
    cols = [c for c in df.columns if c not in by]
    out = df.withColumn(flag, F.lit(value)).select(*cols, flag, *by)
    # Rebalancing gathers each partition's rows but lets several tasks share a large one.
    (
        out.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def orc_export(df: DataFrame, path: str, sort_by: list[str], bloom: list[str]) -> None:
    """Write ORC files that each hold one range of ``sort_by``, with bloom filters and dictionary
    encoding for the named columns. A read of one range opens the few files that hold it."""
    (
        df.repartitionByRange(*sort_by)
        .sortWithinPartitions(*sort_by)
        .write.mode("overwrite")
        .option("orc.bloom.filter.columns", ",".join(bloom))
        .option("orc.bloom.filter.fpp", "0.05")
        .option("orc.dictionary.key.threshold", "1.0")
        .orc(path)
    )


def csv_append(df: DataFrame, path: str, fields: list[str]) -> None:
    """Append the chosen columns as CSV part files, each with one header line."""
    df.select(*fields).write.mode("append").option("header", True).csv(path)


def read_csv_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def skew_histogram(df: DataFrame, col, lo: float, hi: float, n: int) -> DataFrame:
    """Rows per equal-width bucket of a candidate split column: 1..n inside [lo, hi), 0
    below and n + 1 at or above (``width_bucket``), one partial aggregate."""
    b = F.width_bucket(col, F.lit(lo), F.lit(hi), F.lit(n))
    return df.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def day_number(c) -> F.Column:
    """Days since 1970-01-01 for a date column."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def date_day_number(d: str) -> int:
    return (dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days
