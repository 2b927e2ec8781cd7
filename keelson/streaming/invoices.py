"""Streaming invoice jobs: the three-way fan-out and final five-minute store counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.time import millis_to_ts
from keelson.operators import invoices as inv
from keelson.runtime import scratch_path
from keelson.schemas import POS_INVOICES
from keelson.streaming import runner
from keelson.streaming.offsets import NewRecordsSink

FANOUT_OUTPUTS = ("shipments", "loyalty", "analytics")


def invoice_stream(spark: SparkSession, path: str, files_per_trigger=None) -> DataFrame:
    """Invoices as a stream with the fixed invoice schema, one row per record."""
    s = runner.file_stream(spark, path, POS_INVOICES, files_per_trigger=files_per_trigger)
    return s.dropDuplicates(["partition", "offset"])


def fanout_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """One micro-batch (already one row per record) fanned out to three outputs. The batch
    is persisted once, unless the caller has done so, and every output is written to its own
    batch folder, so a replayed batch overwrites rather than duplicates. Card, address line and contact are masked before the analytics write."""
    cached_here = not batch.is_cached
    if cached_here:
        batch.persist()
    try:
        runner.write_batch(inv.shipments(batch, dedupe=False), f"{out_root}/shipments", batch_id)
        runner.write_batch(inv.loyalty_notifications(batch, dedupe=False), f"{out_root}/loyalty", batch_id)
        flat = inv.flatten_invoices(inv.mask_invoices(batch, dedupe=False), with_position=False, dedupe=False)
        runner.write_batch(flat, f"{out_root}/analytics", batch_id)
    finally:
        if cached_here:
            batch.unpersist()


def invoice_fanout(spark: SparkSession, invoices_path: str, work_dir: str | None = None, files_per_trigger=None) -> DataFrame:
    """Run the fan-out over all available invoices; returns the masked analytics rows.
    The shipments and loyalty outputs lie beside it under the same work folder."""
    work = work_dir or scratch_path(spark, "invoice-fanout")
    stream = runner.file_stream(spark, invoices_path, POS_INVOICES, files_per_trigger=files_per_trigger)
    sink = NewRecordsSink(lambda b, i: fanout_batch(b, i, f"{work}/out"), f"{work}/seen")
    runner.run(stream, sink, f"{work}/checkpoint")
    return runner.read_appended(spark, f"{work}/out/analytics")


def store_window_counts_stream(spark: SparkSession, invoices_path: str, work_dir: str | None = None) -> DataFrame:
    """Five-minute store counts kept current as a changelog; late records still count, because
    no window is ever closed."""
    work = work_dir or scratch_path(spark, "store-windows")
    counts = inv.store_window_counts(runner.file_stream(spark, invoices_path, POS_INVOICES))
    key = ["store_id", "window_start", "window_end"]
    runner.run(counts, runner.changelog_sink(f"{work}/changelog", key), f"{work}/checkpoint", "update")
    return runner.read_changelog_state(spark, f"{work}/changelog", key)


def final_store_window_counts(
    spark: SparkSession, invoices_path: str, minutes: int = 5, grace: str = "1 minute", work_dir: str | None = None
) -> DataFrame:
    """Five-minute store counts emitted once when each window closes (append mode). Records
    later than the grace period behind the event-time watermark are dropped, which bounds
    the state kept per window."""
    work = work_dir or scratch_path(spark, "final-store-windows")
    s = runner.file_stream(spark, invoices_path, POS_INVOICES).where(F.col("created_time") > 0)
    s = s.withColumn("event_time", millis_to_ts("created_time")).withWatermark("event_time", grace)
    s = s.dropDuplicatesWithinWatermark(["partition", "offset"])
    counts = s.groupBy("store_id", F.window("event_time", f"{minutes} minutes")).agg(F.count(F.lit(1)).alias("invoice_count"))
    counts = counts.select("store_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "invoice_count")
    runner.run(counts, runner.folder_sink(f"{work}/windows"), f"{work}/checkpoint", "append")
    return runner.read_appended(spark, f"{work}/windows")


class CardPointsSink(runner.FolderSink):
    """Lands each batch's notifications under ``root`` and the points they add to every card and
    day under ``days``: the state from which all running totals follow."""

    def __init__(self, root: str, days: str):
        super().__init__(root)
        self.days = days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            super().__call__(batch, batch_id)
            runner.write_batch(inv.card_day_points(batch), self.days, batch_id)
        finally:
            batch.unpersist()


def loyalty_totals_stream(
    spark: SparkSession, invoices_path: str, work_dir: str | None = None, order=inv.CREATED, factor: float = inv.LOYALTY_FACTOR
) -> DataFrame:
    """Prime-customer notifications with each card's running points total in ``order``.

    The stream keeps the points of every card and day across restarts. An invoice that comes
    late adds to its own day, so every total is the same however the stream was cut."""
    work = work_dir or scratch_path(spark, "loyalty-totals")
    points = inv.card_points(invoice_stream(spark, invoices_path), order, factor, dedupe=False)
    runner.run(points, CardPointsSink(f"{work}/points", f"{work}/card-days"), f"{work}/checkpoint")
    days = runner.read_appended(spark, f"{work}/card-days").groupBy("customer_card_no", "bucket").agg(F.sum("total").alias("total"))
    return inv.card_totals(runner.read_appended(spark, f"{work}/points"), order, days)


def event_time_stream(invoices: DataFrame) -> DataFrame:
    """Streaming event time: created_time when positive, else the record's arrival
    timestamp (a stream has no earlier record of the partition to fall back on)."""
    valid = F.col("created_time") > 0
    return invoices.withColumns(
        {
            "event_time": F.when(valid, millis_to_ts("created_time")).otherwise(F.col("arrival_time")),
            "used_fallback": ~F.coalesce(valid, F.lit(False)),
        }
    )
