"""Generic record operators: copy removal, latest-per-key and skew-safe ordered scans.

Ordered scans (fill-forward, running totals) normally run as one window per key, which puts
a hot key's whole history in one task. The two-level forms here split each key into
buckets of its ordering column: a window runs inside every (key, bucket), and a small
per-bucket summary carries state from earlier buckets. Work per task is bounded by the
bucket size, whatever share of the rows one key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.runtime import checkpoint_root


def one_per_record(
    df: DataFrame, identity: Sequence[str] = ("partition", "offset"), where: Column | None = None
) -> DataFrame:
    """Keep one row per record identity; rows equal in the identity are copies of one
    record (a redelivered copy keeps its old offset). A stream remembers every identity it
    has seen, without a time limit: a copy may arrive long after its record, and a record may
    arrive after a restart.

    ``where`` filters on record content before copies are removed: copies are identical,
    so the result is the same, but the filter reaches the scan and the de-duplication
    shuffle only carries rows that are kept."""
    if where is not None:
        df = df.where(where)
    return df.dropDuplicates(list(identity))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the named columns of the row highest in ``order`` (one aggregate, no window:
    partial aggregation keeps a hot key cheap)."""
    order_struct = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_latest")
    return df.groupBy(*key).agg(picked).select(*key, "_latest.*")


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """For each row, the last non-null ``value`` among rows of its key ordered by ``order``
    (up to and including the row, or strictly before it). ``bucket`` must be a monotone
    function of the ordering, such as the date's year or the offset divided by a stride."""
    b = "_ff_bucket"
    data = df.withColumn(b, bucket)
    frame_end = Window.currentRow if include_current else -1
    inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    data = data.withColumn("_ff_in", F.last(F.col(value), ignorenulls=True).over(inner))
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = data.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_ff_last")
    )
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, b, F.last("_ff_last", ignorenulls=True).over(before).alias("_ff_carry"))
    return (
        data.join(carry, [*keys, b], "left")
        .withColumn(out, F.coalesce(F.col("_ff_in"), F.col("_ff_carry")))
        .drop("_ff_in", "_ff_carry", b)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Running sum of ``value`` per key in ascending ``order`` (nulls first; rows up to and
    including the current one; null values add nothing). ``bucket`` must be monotone in the
    ordering. Rows whose key is null get a null total and never join a window. A caller that
    keeps the sum of every key and bucket passes them as ``sums`` (keys, ``bucket``, ``total``)."""
    b = "_rt_bucket"
    data = df.withColumn(b, bucket)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = data.where(has_key)
    inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    keyed = keyed.withColumn("_rt_in", F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(inner))
    if sums is None:
        summary = keyed.groupBy(*keys, b).agg(F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_rt_sum"))
    else:
        summary = sums.select(*keys, F.col("bucket").alias(b), F.col("total").alias("_rt_sum"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, b, F.coalesce(F.sum("_rt_sum").over(before), F.lit(0.0)).alias("_rt_carry"))
    keyed = keyed.join(carry, [*keys, b], "inner").withColumn(out, F.col("_rt_in") + F.col("_rt_carry"))
    unkeyed = data.where(~has_key).withColumn(out, F.lit(None).cast("double"))
    cols = [*df.columns, out]
    return keyed.select(*cols).unionByName(unkeyed.select(*cols))


def global_index(values: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """Distinct non-null values with their 1-based position in ascending order, computed
    without a single-task window: the values are range-partitioned and sorted, and each
    row's position is its rank inside its sort partition plus the sizes of all earlier
    partitions (a summary with one row per partition)."""
    ordered = values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    # Positions depend on which sort partition a value lands in; the range bounds come
    # from sampling, so the tagged rows are checkpointed once and every branch (and any
    # retried task) reads the same assignment.
    checkpoint_root(values.sparkSession)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    ranked = tagged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(col)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return ranked.join(offsets, "_pid").select(F.col(col), (F.col("_off") + F.col("_r")).alias(name))


def consecutive_pairs(values: DataFrame, col: str, first: str, second: str) -> DataFrame:
    """Each distinct value paired with the next larger one (positions i and i + 1)."""
    indexed = global_index(values, col, "_i")
    nxt = indexed.select(F.col(col).alias(second), (F.col("_i") - 1).alias("_i"))
    return indexed.withColumnRenamed(col, first).join(nxt, "_i").select(first, second)
