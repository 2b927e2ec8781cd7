"""Changelog tables: latest value per key by arrival, deletes, signed change streams and
aggregates over current rows.

A changelog record carries a key and a ``value`` struct; a null value deletes the key.
Arrival order is (offset, partition), highest last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.records import fill_forward, latest_per_key, one_per_record

ARRIVAL = ("offset", "partition")
VALUE_FIELDS = ("name", "department", "salary", "age")


def latest_records(changes: DataFrame, key: str = "emp_id") -> DataFrame:
    """The newest record per key (value possibly null), as (key, value, offset)."""
    return latest_per_key(one_per_record(changes), [key], list(ARRIVAL), ["value", "offset"])


def current_rows(changes: DataFrame, key: str = "emp_id") -> DataFrame:
    """Current state per key with deletes applied: one row per live key with the value's
    fields and the offset of the record that set it."""
    latest = latest_records(changes, key).where(F.col("value").isNotNull())
    return latest.select(key, *[F.col(f"value.{f}").alias(f) for f in VALUE_FIELDS], "offset")


def filter_current(current: DataFrame, contains: str, key: str = "emp_id") -> DataFrame:
    """Current rows whose key contains a substring, case-sensitive."""
    return current.where(F.col(key).contains(contains))


def with_previous_state(changes: DataFrame, key: str = "emp_id", offset_stride: int = 1 << 20, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record (key, offset, partition, value and the columns to ``keep``) with ``_prev.v``: the key's state
    just before the record (null when none or deleted). The backward scan is bucketed by
    offset, so a key updated very often is spread over many tasks."""
    recs = one_per_record(changes).select(key, "offset", "partition", "value", *keep)
    recs = recs.withColumn("_wrapped", F.struct(F.col("value").alias("v")))
    return fill_forward(
        recs, [key], list(ARRIVAL), F.floor(F.col("offset") / F.lit(offset_stride)), "_wrapped", "_prev", include_current=False
    )


def signed_changes(changes: DataFrame, key: str = "emp_id", offset_stride: int = 1 << 20) -> DataFrame:
    """The table's change stream: per record, a -1 row with the key's previous state (if
    any) and a +1 row with the new value (if not a delete). The previous state is found by
    a bucketed backward scan, so a key updated very often is not one task."""
    return signed_rows(with_previous_state(changes, key, offset_stride), key)


def signed_changes_since(current: DataFrame | None, changes: DataFrame, key: str = "emp_id") -> tuple[DataFrame, DataFrame]:
    """The signed rows of new records against the saved newest record of each key (``key``,
    ``offset``, ``partition``, ``value``), and the newest records to save in turn.

    Copies and records older than their key's saved one change nothing. Only keys with new
    records are looked up."""
    fields = [key, *ARRIVAL, "value"]
    new = one_per_record(changes).select(*fields, F.lit(False).alias("saved"))
    if current is not None:
        same = F.col(key).eqNullSafe(F.col("_key"))
        known = current.join(new.select(F.col(key).alias("_key")).distinct(), same, "left_semi").select(*fields, F.lit(True).alias("saved"))
        place = known.select(F.col(key).alias("_key"), F.struct(*ARRIVAL).alias("_place"))
        later = F.col("_place").isNull() | (F.struct(*ARRIVAL) > F.col("_place"))
        new = new.join(place, same, "left").where(later).drop("_key", "_place")
        records = new.unionByName(known)
    else:
        records = new
    signed = signed_rows(with_previous_state(records, key, keep=["saved"]).where(~F.col("saved")), key)
    return signed, latest_per_key(new, [key], list(ARRIVAL), [*ARRIVAL, "value"])


def signed_rows(prev: DataFrame, key: str = "emp_id") -> DataFrame:
    """The -1 and +1 rows of records that carry their key's previous state."""
    old = prev.where(F.col("_prev.v").isNotNull()).select(key, "offset", F.lit(-1).alias("sign"), F.col("_prev.v").alias("s"))
    new = prev.where(F.col("value").isNotNull()).select(key, "offset", F.lit(1).alias("sign"), F.col("value").alias("s"))
    return old.unionByName(new).select(key, "offset", "sign", *[F.col(f"s.{f}").alias(f) for f in VALUE_FIELDS])


def group_stats(rows: DataFrame, group: str = "department", value: str = "salary") -> DataFrame:
    """Count, 64-bit total and mean of a value per group, over rows with both present."""
    kept = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(group).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum(F.col(value).cast("bigint")).alias("total_salary"),
    ).withColumn("avg_salary", F.col("total_salary") / F.col("employee_count"))


def stream_group_stats(changes: DataFrame) -> DataFrame:
    """Department stats over every change record: an update counts again."""
    recs = one_per_record(changes, where=F.col("value").isNotNull())
    return group_stats(recs.select(F.col("value.department").alias("department"), F.col("value.salary").alias("salary")))


def signed_group_stats(signed: DataFrame, group: str = "department", value: str = "salary") -> DataFrame:
    """Group stats maintained from signed changes: sums of sign and sign x value. Groups
    emptied by updates and deletes end with a zero count."""
    kept = signed.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(group).agg(
        F.sum("sign").cast("bigint").alias("employee_count"),
        F.sum(F.col("sign") * F.col(value).cast("bigint")).cast("bigint").alias("total_salary"),
    )


def finish_signed_stats(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("employee_count") > 0).withColumn("avg_salary", F.col("total_salary") / F.col("employee_count"))


def value_counts(current: DataFrame, col: str = "age", name: str = "people") -> DataFrame:
    """Number of current keys at each value."""
    return current.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def department_flows(changes: DataFrame, key: str = "emp_id") -> DataFrame:
    """Per department, how many records moved an employee into it (from another
    department, from none, or as a new hire) and out of it (to another department or by a
    delete). Records that keep the department move nobody. Each move adds one arrival and
    one departure row, summed in a single partially aggregated group-by."""
    prev = with_previous_state(changes, key)
    src, dst = F.col("_prev.v.department"), F.col("value.department")
    moved = prev.where(~src.eqNullSafe(dst)).select(
        F.explode(
            F.array(
                F.struct(dst.alias("department"), F.lit(1).alias("a"), F.lit(0).alias("d")),
                F.struct(src.alias("department"), F.lit(0).alias("a"), F.lit(1).alias("d")),
            )
        ).alias("m")
    )
    flows = moved.where(F.col("m.department").isNotNull()).groupBy(F.col("m.department").alias("department"))
    return flows.agg(F.sum("m.a").cast("bigint").alias("arrivals"), F.sum("m.d").cast("bigint").alias("departures")).withColumn(
        "net_change", F.col("arrivals") - F.col("departures")
    )


def state_history(changes: DataFrame, key: str = "emp_id", offset_stride: int = 1 << 20) -> DataFrame:
    """Every state a key has had and the arrival times between which it held.

    Neighbouring records with equal values are one period; a delete ends a period without
    starting a listed one. Both scans, back to the previous value and ahead to the next
    period, are bucketed by offset, so a key updated very often is spread over many tasks."""
    recs = one_per_record(changes).select(key, "offset", "partition", "arrival_time", "value")
    stride = F.lit(offset_stride)
    before = fill_forward(
        recs.withColumn("_state", F.struct(F.col("value").alias("v"))), [key], list(ARRIVAL),
        F.floor(F.col("offset") / stride), "_state", "_before", include_current=False,
    )
    starts = before.where(~F.col("value").eqNullSafe(F.col("_before.v"))).drop("_state", "_before")
    # Seen backwards, the next period is the previous row.
    turned = starts.withColumns({"_o": -F.col("offset"), "_p": -F.col("partition")})
    ended = fill_forward(
        turned.withColumn("_start", F.struct("arrival_time")), [key], ["_o", "_p"],
        F.floor(F.col("_o") / stride), "_start", "_next", include_current=False,
    )
    return ended.where(F.col("value").isNotNull()).select(
        key, "partition", "offset", *[F.col(f"value.{f}").alias(f) for f in VALUE_FIELDS],
        F.col("arrival_time").alias("valid_from"), F.col("_next.arrival_time").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
