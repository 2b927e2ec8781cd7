"""Topic sources and sinks in the record envelope (key, value, topic, partition, offset,
timestamp), plus output-partition routing of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import java_string_hash

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]


def topic_source(spark: SparkSession, servers: str, topics=None, pattern: str | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to named topics or a topic name pattern on a broker; key and value are
    cast to text."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def topic_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Write keyed records (key, value) to a topic; the checkpoint makes restarts resume."""
    out = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def console_sink(df: DataFrame, mode: str = "append"):
    return df.writeStream.format("console").outputMode(mode).option("truncate", False).start()


def key_parity_partition(key: Column, n: int = 2) -> Column:
    """Output partition from an integer key taken modulo n; a null or non-integer key is an
    error, raised inside the query."""
    as_long = key.try_cast("bigint")
    error = F.raise_error(F.concat(F.lit("key is not an integer: "), F.coalesce(key, F.lit("null"))))
    return F.when(as_long.isNull(), error).otherwise(F.pmod(as_long, F.lit(n))).cast("int")


def key_hash_partition(key: Column, n: int) -> Column:
    """Output partition from the JVM string hash of the key, non-negative modulo n."""
    return F.pmod(java_string_hash(key), F.lit(n)).cast("int")


def route_by_key(df: DataFrame, key: str, n: int, how: str = "hash") -> DataFrame:
    part = key_parity_partition(F.col(key), n) if how == "parity" else key_hash_partition(F.col(key), n)
    return df.withColumn("target_partition", part)
