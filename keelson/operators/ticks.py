"""Trade tick operators: interval averages of the latest prices, daily price quantiles and
price bars rolled up from ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.time import millis_to_ts, millis_to_utc_date, ts_floor
from keelson.operators.records import one_per_record


def priced_ticks(ticks: DataFrame) -> DataFrame:
    return one_per_record(ticks, where=F.col("last_traded_price").isNotNull())


def newest_ticks(priced: DataFrame, n: int = 10, every_seconds: int = 10) -> DataFrame:
    """The last n ticks (``ticks``, in arrival order) of each symbol and arrival interval."""
    t = priced.select(
        "symbol",
        ts_floor("arrival_time", every_seconds).alias("interval_start"),
        F.struct("arrival_time", "partition", "offset").alias("_order"),
        F.col("last_traded_price").alias("price"),
    )
    newest = Window.partitionBy("symbol", "interval_start").orderBy(F.col("_order").desc())
    t = t.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= n)
    return t.groupBy("symbol", "interval_start").agg(
        F.array_sort(F.collect_list(F.struct("_order", "price"))).alias("ticks")
    )


def _last(ticks: Column, n: int) -> Column:
    return F.slice(ticks, F.greatest(F.size(ticks) - n + 1, F.lit(1)), n)


def merge_newest_ticks(parts: DataFrame, n: int = 10) -> DataFrame:
    """One list per symbol and interval from several results of :func:`newest_ticks`."""
    ticks = F.array_sort(F.flatten(F.collect_list("ticks")))
    return parts.groupBy("symbol", "interval_start").agg(_last(ticks, n).alias("ticks"))


def recent_mean(newest: DataFrame, n: int = 10) -> DataFrame:
    """``mean`` of a symbol's last n prices at the end of each interval in which it traded. The
    lists of the last n intervals always hold the last n ticks, because each has one."""
    w = Window.partitionBy("symbol").orderBy("interval_start").rowsBetween(-(n - 1), 0)
    prices = F.transform(_last(F.flatten(F.collect_list("ticks").over(w)), n), lambda x: x["price"])
    mean = F.aggregate(prices, F.lit(0.0), lambda a, p: a + p) / F.size(prices)
    return newest.select("symbol", "interval_start", mean.alias("mean"))


def tick_average(ticks: DataFrame, n: int = 10, every_seconds: int = 10) -> DataFrame:
    """Per symbol and arrival interval with ticks, floor(mean + 0.5) of the symbol's last n
    prices up to its last tick in the interval; the buffer carries across intervals. Each
    interval is first reduced to its own last n ticks, which keeps a busy symbol spread out."""
    means = recent_mean(newest_ticks(priced_ticks(ticks), n, every_seconds), n)
    return means.select("symbol", "interval_start", F.floor(F.col("mean") + 0.5).cast("bigint").alias("avg_price"))


def trigger_averages(newest: DataFrame, n: int = 10, every_seconds: int = 10) -> DataFrame:
    """The averages stamped with the end of their interval. Means are rounded to six decimals
    first, so that the order of summing cannot decide a half."""
    ends = F.timestamp_micros(F.unix_micros("interval_start") + every_seconds * 1_000_000)
    rounded = F.floor(F.round("mean", 6) + 0.5).cast("bigint")
    return recent_mean(newest, n).select("symbol", ends.alias("trigger_time"), rounded.alias("avg_price"))


def approx_tick_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily 5th, 50th and 95th percentile price per symbol from mergeable sketches."""
    t = priced_ticks(ticks).withColumn("day", millis_to_utc_date("tick_time"))
    q = F.percentile_approx("last_traded_price", [0.05, 0.5, 0.95], accuracy)
    return t.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol", "day", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def tick_bars(ticks: DataFrame, every_seconds: int = 60) -> DataFrame:
    """Open, high, low and close per symbol and epoch-aligned bucket of trade time.

    Open and close are the prices of the bucket's first and last tick in (tick_time,
    partition, offset) order, so ticks arriving late or out of order land in the bar they
    were traded in. Copies are removed first (a shuffle on the record identity, which
    spreads evenly whatever the symbol skew); the bars are then one aggregate keyed by
    (symbol, bucket) with partial aggregation before its shuffle, so a busy symbol is
    spread over its buckets.
    """
    t = priced_ticks(ticks)
    order = F.struct("tick_time", "partition", "offset")
    price = F.col("last_traded_price")
    return t.groupBy("symbol", ts_floor(millis_to_ts("tick_time"), every_seconds).alias("bar_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
    )
