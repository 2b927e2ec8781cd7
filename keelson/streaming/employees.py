"""Streaming employee changelog jobs.

The current table is a latest-per-key aggregate; department totals over current rows are
kept from a signed change stream (old state retracted, new state added), found from each
batch and the saved newest records, and summed by a second query whose committed state can
be read back for lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from keelson.operators import changelog as cl
from keelson.operators.records import one_per_record
from keelson.runtime import scratch_path
from keelson.schemas import EMPLOYEE_CHANGES
from keelson.streaming import runner

SIGNED_SCHEMA = "emp_id string, offset long, sign int, name string, department string, salary int, age int"


def change_stream(spark: SparkSession, path: str, files_per_trigger=None) -> DataFrame:
    return runner.file_stream(spark, path, EMPLOYEE_CHANGES, files_per_trigger=files_per_trigger)


def current_employees_stream(spark: SparkSession, path: str, work_dir: str | None = None, files_per_trigger=None) -> DataFrame:
    """Latest record per employee kept as streaming state (copies never change a
    ``max_by``), published as a changelog; returns the final table with deletes applied."""
    work = work_dir or scratch_path(spark, "current-employees")
    s = change_stream(spark, path, files_per_trigger)
    latest = s.groupBy("emp_id").agg(
        F.max_by(F.struct("value", "offset"), F.struct("offset", "partition")).alias("latest")
    )
    runner.run(latest, runner.changelog_sink(f"{work}/changelog", "emp_id"), f"{work}/checkpoint", "update")
    state = runner.read_changelog_state(spark, f"{work}/changelog", "emp_id")
    live = state.where(F.col("latest.value").isNotNull())
    return live.select("emp_id", *[F.col(f"latest.value.{f}").alias(f) for f in cl.VALUE_FIELDS], F.col("latest.offset").alias("offset"))


def department_stats_stream(spark: SparkSession, path: str, work_dir: str | None = None) -> DataFrame:
    """Department count, total and mean salary over every change record, kept current."""
    work = work_dir or scratch_path(spark, "department-stats-stream")
    s = change_stream(spark, path)
    stats = cl.stream_group_stats(s).drop("avg_salary")
    runner.run(stats, runner.changelog_sink(f"{work}/changelog", "department"), f"{work}/checkpoint", "update")
    state = runner.read_changelog_state(spark, f"{work}/changelog", "department")
    return state.withColumn("avg_salary", F.col("total_salary") / F.col("employee_count"))


class SignedChangesSink(runner.FolderSink):
    """Writes the signed rows of every batch, found from its records and the saved newest record
    of the employees in it."""

    def __init__(self, work: str):
        super().__init__(f"{work}/signed")
        self.current = runner.KeyedTable(f"{work}/current", "emp_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        signed, newest = cl.signed_changes_since(self.current.read(batch.sparkSession, before=batch_id), batch)
        super().__call__(signed, batch_id)
        self.current.write(newest, batch_id)
        batch.unpersist()


def signed_change_stream(spark: SparkSession, path: str, work: str, files_per_trigger=None):
    """Query one: the employee table's signed change stream, appended to a folder sink."""
    return runner.run(change_stream(spark, path, files_per_trigger), SignedChangesSink(work), f"{work}/signed-checkpoint")


def department_totals_from_signed(spark: SparkSession, work_dir: str) -> None:
    """Query two: sum the signed changes per department; its state store holds the
    running aggregate and its changelog the published values."""
    signed = spark.readStream.schema(SIGNED_SCHEMA + f", {runner.BATCH_COL} long").parquet(f"{work_dir}/signed")
    sums = cl.signed_group_stats(signed)
    runner.run(sums, runner.changelog_sink(f"{work_dir}/totals", "department"), f"{work_dir}/totals-checkpoint", "update")


def department_stats_table_stream(spark: SparkSession, path: str, work_dir: str | None = None) -> DataFrame:
    """Department stats over current employees, maintained from signed changes. Returns
    the final published rows (departments with at least one employee)."""
    work = work_dir or scratch_path(spark, "department-stats-table")
    signed_change_stream(spark, path, work)
    department_totals_from_signed(spark, work)
    state = runner.read_changelog_state(spark, f"{work}/totals", "department")
    return cl.finish_signed_stats(state)


def query_department_state(spark: SparkSession, work_dir: str, department: str | None = None) -> DataFrame:
    """Look up the running department aggregate in the committed state of query two,
    without re-reading the change records."""
    st = spark.read.format("statestore").load(f"{work_dir}/totals-checkpoint")
    buffers = F.col("value").cast("struct<employee_count:bigint,total_salary:bigint>")
    out = st.select(F.col("key.department").alias("department"), buffers.alias("v")).select("department", "v.*")
    if department is not None:
        out = out.where(F.col("department") == department)
    return cl.finish_signed_stats(out)


HELD = "announced_at bigint, offset bigint, deleted boolean, name string, department string, salary int, age int"
HELD_FIELDS = [c.split(" ")[0] for c in HELD.split(", ")]


class HeldUpdates(StatefulProcessor):
    """Holds each employee's newest update until the wait that the first one started is over."""

    def __init__(self, wait_ms: int):
        self.wait = wait_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("held", HELD)

    def close(self) -> None:
        pass

    @staticmethod
    def _announced(key, update: tuple) -> Row:
        return Row(emp_id=key[0], **dict(zip(HELD_FIELDS, update, strict=True)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = saved = tuple(self.state.get()) if self.state.exists() else None
        for arrived, offset, _, value in sorted(((r.arrived, r.offset, r.partition, r.value) for r in rows), key=lambda u: u[:3]):
            if held and arrived >= held[0]:
                yield self._announced(key, held)
                held = None
            until = held[0] if held else arrived + self.wait
            held = (until, offset, value is None, *(None if value is None else value[f] for f in cl.VALUE_FIELDS))
        self.state.update(held)
        if not saved or saved[0] != held[0]:
            self.handle.registerTimer(held[0])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held = tuple(self.state.get()) if self.state.exists() else None
        # A later wait has a timer of its own.
        if held and held[0] <= expiredTimerInfo.getExpiryTimeInMs():
            self.state.clear()
            yield self._announced(key, held)


def throttled_updates(
    spark: SparkSession, path: str, work_dir: str | None = None, wait_minutes: int = 5, files_per_trigger=None
) -> DataFrame:
    """The newest update of each employee at the end of every wait. The clock is the arrival time.

    Waits that are still open when the input ends are listed with the update they hold; the next
    run goes on with them."""
    work = work_dir or scratch_path(spark, "throttled-updates")
    changes = one_per_record(change_stream(spark, path, files_per_trigger)).withWatermark("arrival_time", "1 minute")
    updates = changes.select("emp_id", "arrival_time", F.unix_millis("arrival_time").alias("arrived"), "partition", "offset", "value")
    found = updates.groupBy("emp_id").transformWithState(
        HeldUpdates(wait_minutes * 60_000), f"emp_id string, {HELD}", "Append", "EventTime"
    )
    runner.run(found, runner.folder_sink(f"{work}/announced"), f"{work}/checkpoint")
    operators = spark.read.format("state-metadata").load(f"{work}/checkpoint").where(F.col("operatorName").startswith("transformWithState"))
    held = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).option("stateVarName", "held")
    still = held.load(f"{work}/checkpoint").select("key.emp_id", "value.*")
    rows = runner.read_appended(spark, f"{work}/announced").unionByName(still)
    return rows.withColumn("announced_at", F.timestamp_millis("announced_at"))


def people_per_age_stream(spark: SparkSession, path: str, work_dir: str | None = None) -> DataFrame:
    """Current employees per age, kept from the signed change stream: an employee whose age
    changes moves from the old count to the new one."""
    work = work_dir or scratch_path(spark, "people-per-age")
    signed_change_stream(spark, path, work)
    signed = spark.readStream.schema(SIGNED_SCHEMA + f", {runner.BATCH_COL} long").parquet(f"{work}/signed")
    counts = signed.where(F.col("age").isNotNull()).groupBy("age").agg(F.sum("sign").cast("bigint").alias("people"))
    runner.run(counts, runner.changelog_sink(f"{work}/ages", "age"), f"{work}/ages-checkpoint", "update")
    state = runner.read_changelog_state(spark, f"{work}/ages", "age")
    return state.where(F.col("people") > 0)
