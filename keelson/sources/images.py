"""Image folders decoded by Spark's image source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def image_scan(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Decode every image under ``folder`` into origin, size, channels, mode and pixel
    bytes; files that are not images are skipped.

    Spark would list each of up to 10,000 subfolders in a task of its own; a few tasks per core
    list them sooner."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        df = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", recursive).load(folder)
    finally:
        spark.conf.set(name, before)
    return df.select(
        F.col("image.origin").alias("origin"),
        F.col("image.width").alias("width"),
        F.col("image.height").alias("height"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
    )
