"""Warehouse reports over customers and orders: group maxima, self-joins, ranks and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_group_max(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows holding their group's largest value, ties kept; null groups and values drop.
    The maxima come from one partial aggregate and are joined back, so a dominant group
    never lands in a single window task."""
    kept = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    best = kept.groupBy(group).agg(F.max(value).alias("_best"))
    return kept.join(best, group).where(F.col(value) == F.col("_best")).drop("_best")


def threshold_self_join(df: DataFrame, key: str, value: str, above: float, id_col: str, name_col: str) -> DataFrame:
    """Rows above a threshold left-joined back to all rows on (key, value); m rows sharing
    (key, value) give m^2 rows; nulls never match."""
    left = df.where(F.col(value) > above).select(
        F.col(id_col).alias("left_custkey"), F.col(key).alias("_lk"), F.col(value).alias("_lv")
    )
    right = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(id_col).alias("right_custkey"), F.col(name_col).alias("right_name"), F.col(key).alias("_rk"), F.col(value).alias("_rv")
    )
    joined = left.join(right, (F.col("_lk") == F.col("_rk")) & (F.col("_lv") == F.col("_rv")), "left")
    return joined.select("left_custkey", F.col("_lk").alias(key), F.col("_lv").alias(value), "right_custkey", "right_name")


def nth_highest(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose value is the n-th largest distinct non-null value. The n largest distinct
    values come from a distributed top-n; only those n values meet the table again."""
    top = df.where(F.col(value).isNotNull()).select(value).distinct().orderBy(F.col(value).desc()).limit(n)
    nth = top.agg(F.min(value).alias("_v"), F.count(F.lit(1)).alias("_c")).where(F.col("_c") == n)
    return df.join(nth, F.col(value) == F.col("_v"), "left_semi")


def dense_rank_desc(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """Dense rank of ``value`` within ``group``, highest first; null groups form one group;
    null values share the last rank.

    Distinct values are ranked in two levels: within unit-width value bands by a window,
    plus the number of distinct values in higher bands of the group from a small per-band
    summary, so a group holding most rows is still ranked by many tasks.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    vals = vals.withColumn("_band", F.floor(F.col(value)))
    inner = Window.partitionBy(group, "_band").orderBy(F.col(value).desc())
    vals = vals.withColumn("_r", F.row_number().over(inner))
    bands = vals.groupBy(group, "_band").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(group).orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(group, "_band", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    bands = bands.withColumnsRenamed({group: "_bg", "_band": "_bb"})
    on = F.col(group).eqNullSafe(F.col("_bg")) & (F.col("_band") == F.col("_bb"))
    ranked = vals.join(bands, on).select(
        F.col(group).alias("_g"), F.col(value).alias("_v"), (F.col("_above") + F.col("_r")).alias("_rank")
    )
    per_group = vals.groupBy(group).agg(F.count(F.lit(1)).alias("_distinct")).withColumnRenamed(group, "_g2")
    joined = df.join(ranked, F.col(group).eqNullSafe(F.col("_g")) & (F.col(value) == F.col("_v")), "left")
    joined = joined.join(per_group, F.col(group).eqNullSafe(F.col("_g2")), "left")
    rank = F.coalesce(F.col("_rank"), F.coalesce(F.col("_distinct"), F.lit(0)) + 1).cast("int")
    return joined.withColumn(out, rank).drop("_g", "_v", "_rank", "_g2", "_distinct")


def left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact-to-dimension left join; facts without a dimension row are kept."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left")


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | None = None) -> DataFrame:
    """Global sort (range-partitioned) on one or more columns in either direction."""
    asc = list(ascending) if ascending else [True] * len(keys)
    return df.orderBy(*[F.col(k).asc() if a else F.col(k).desc() for k, a in zip(keys, asc, strict=True)])
