"""Trade tick jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import ticks as tk
from keelson.runtime import read_table, table_path
from keelson.streaming import sessions


def tick_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ten seconds, the rounded mean of each traded symbol's last ten prices."""
    return tk.tick_average(read_table(spark, tables_dir, "ticks"))


TICK_AVERAGE_SQL = """
WITH t AS (SELECT DISTINCT ON ("partition", "offset") * FROM ticks WHERE last_traded_price IS NOT NULL),
m AS (SELECT symbol, time_bucket(INTERVAL 10 SECOND, arrival_time) AS interval_start,
             avg(last_traded_price) OVER (PARTITION BY symbol ORDER BY arrival_time, "partition", "offset"
                                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m,
             row_number() OVER (PARTITION BY symbol, time_bucket(INTERVAL 10 SECOND, arrival_time)
                                ORDER BY arrival_time DESC, "partition" DESC, "offset" DESC) AS rk
      FROM t)
SELECT symbol, interval_start, CAST(floor(m + 0.5) AS BIGINT) AS avg_price FROM m WHERE rk = 1
"""


def approx_tick_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily 5th/50th/95th percentile trade price per symbol."""
    return tk.approx_tick_price_quantiles(read_table(spark, tables_dir, "ticks"))


def tick_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute open/high/low/close bars per symbol, built from trade ticks by trade time."""
    return tk.tick_bars(read_table(spark, tables_dir, "ticks"), every_seconds=60)


TICK_MINUTE_BARS_SQL = """
WITH t AS (SELECT DISTINCT ON ("partition", "offset") * FROM ticks WHERE last_traded_price IS NOT NULL)
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, make_timestamp(tick_time * 1000)) AS bar_start,
       count(*) AS ticks,
       arg_min(last_traded_price, (tick_time, "partition", "offset")) AS open,
       max(last_traded_price) AS high, min(last_traded_price) AS low,
       arg_max(last_traded_price, (tick_time, "partition", "offset")) AS close
FROM t GROUP BY ALL
"""


def tick_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ten seconds of replayed arrivals, the rounded mean of each traded symbol's last prices."""
    return sessions.tick_average_stream(spark, table_path(tables_dir, "ticks"))


TICK_AVERAGE_STREAM_SQL = """
WITH t AS (SELECT DISTINCT ON ("partition", "offset") * FROM ticks WHERE last_traded_price IS NOT NULL),
m AS (SELECT symbol, time_bucket(INTERVAL 10 SECOND, arrival_time) + INTERVAL 10 SECOND AS trigger_time,
             avg(last_traded_price) OVER (PARTITION BY symbol ORDER BY arrival_time, "partition", "offset"
                                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m,
             row_number() OVER (PARTITION BY symbol, time_bucket(INTERVAL 10 SECOND, arrival_time)
                                ORDER BY arrival_time DESC, "partition" DESC, "offset" DESC) AS rk
      FROM t)
SELECT symbol, trigger_time, CAST(floor(round(m, 6) + 0.5) AS BIGINT) AS avg_price FROM m WHERE rk = 1
"""
