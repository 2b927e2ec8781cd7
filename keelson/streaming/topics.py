"""Streaming topic jobs: landing raw records, joining payment streams, routing open
records and publishing two feeds atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import topics as tp
from keelson.runtime import scratch_path
from keelson.schemas import TOPIC_RECORDS
from keelson.streaming import runner
from keelson.streaming.offsets import NewRecordsSink

LANDED_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def record_stream(spark: SparkSession, path: str, files_per_trigger=None) -> DataFrame:
    return runner.file_stream(spark, path, TOPIC_RECORDS, files_per_trigger=files_per_trigger)


def _published(stream: DataFrame, work: str, columns: list[str]) -> DataFrame:
    """Publish each record of a topic stream once, all topics of a batch together, and read it back."""
    rows = stream.select(*columns)
    sink = NewRecordsSink(runner.CommittedSink(f"{work}/published", ["topic"]), f"{work}/seen", ["topic", "partition"])
    runner.run(rows, sink, f"{work}/checkpoint")
    return runner.read_committed(stream.sparkSession, f"{work}/published", rows.schema)


def land_topic_records(
    spark: SparkSession, path: str, pattern: str = "payment_.*", out_dir: str | None = None, files_per_trigger=None
) -> DataFrame:
    """Subscribe by topic pattern and land raw records in folders by topic. A restart neither
    loses nor repeats records, and readers see committed batches only."""
    s = tp.matching_topics(record_stream(spark, path, files_per_trigger=files_per_trigger), pattern)
    return _published(s, out_dir or scratch_path(spark, "landed-topics"), LANDED_COLUMNS)


PAIR = ["request_partition", "request_offset", "confirmation_partition", "confirmation_offset"]
PAYMENT_SIDE = "topic string, partition int, offset bigint, key string, created_time bigint, otp bigint, event_time timestamp, day date"


class PaymentArchive(runner.FolderSink):
    """Keeps payment records by day of their event time, for partners that come after the join
    has forgotten them.

    A record is late once its event time lies behind the newest of all earlier batches by more
    than the join waits. The archive pairs late records itself, reading only the days around them.
    """

    def __init__(self, work: str, wait_minutes: int, within_minutes: int):
        super().__init__(f"{work}/archive", ["day"])
        self.work, self.wait, self.within = work, wait_minutes, within_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        super().__call__(batch.withColumn("day", F.to_date("event_time")), batch_id)
        archive = spark.read.schema(f"{PAYMENT_SIDE}, {runner.BATCH_COL} int").parquet(self.root).where(F.col(runner.BATCH_COL) <= batch_id)
        own = archive.where(F.col(runner.BATCH_COL) == batch_id)
        before = None
        if batch_id > 0:
            before = spark.read.parquet(runner.batch_folder(f"{self.work}/newest", batch_id - 1)).first()["newest"]
        newest = own.agg(F.greatest(F.max("event_time"), F.lit(before).cast("timestamp")).alias("newest"))
        runner.write_batch(newest, f"{self.work}/newest", batch_id)
        if before is None:
            return
        late = own.where(F.col("event_time") < F.lit(before) - F.expr(f"INTERVAL {self.wait} MINUTES"))
        days = [F.to_date(F.col("event_time") + F.expr(f"INTERVAL {k * self.within} MINUTES")) for k in (-1, 0, 1)]
        near = [row[0] for row in late.select(F.explode(F.array(*days))).distinct().collect()]
        if near:
            around = archive.where(F.col("day").isin(near)).join(late.select("key").distinct(), "key", "left_semi")
            runner.write_batch(tp.payment_pairs(around, self.within * 60_000), f"{self.work}/pairs/found=late", batch_id)


def payment_status_stream(
    spark: SparkSession, path: str, within_minutes: int = 5, work_dir: str | None = None, wait_minutes: int = 60
) -> DataFrame:
    """Requests joined with confirmations of the same key within +-5 minutes of event time.

    Both sides of the join carry a watermark that trails the newest record by ``wait_minutes``,
    so its state only holds recent records. Older partners are found in an archive on disk,
    and a pair counts however late either record comes and whatever restarts lie between."""
    work = work_dir or scratch_path(spark, "payment-status")
    decoded = tp.payment_event_time(tp.decode_payments(runner.file_stream(spark, path, TOPIC_RECORDS), dedupe=False))
    usable = decoded.where(F.col("key").isNotNull() & F.col("event_time").isNotNull())
    usable = usable.select("topic", "partition", "offset", "key", "created_time", "otp", "event_time")
    runner.run(usable, PaymentArchive(work, wait_minutes, within_minutes), f"{work}/archive-checkpoint")
    # The join reads whole archived batches, so it forgets nothing that the archive takes to be in time.
    archived = runner.file_stream(spark, f"{work}/archive", PAYMENT_SIDE)

    def side(topic: str, name: str) -> DataFrame:
        rows = archived.where(F.col("topic") == topic).withWatermark("event_time", f"{wait_minutes} minutes")
        return rows.select(
            F.col("key").alias(f"{name}_key"), F.col("event_time").alias(f"{name}_time"), F.col("otp").alias(f"{name}_otp"),
            F.col("partition").alias(f"{name}_partition"), F.col("offset").alias(f"{name}_offset"),
        )

    within = F.expr(f"INTERVAL {within_minutes} MINUTES")
    near = F.col("confirmation_time").between(F.col("request_time") - within, F.col("request_time") + within)
    same = F.col("request_key") == F.col("confirmation_key")
    joined = side("payment_requests", "request").join(side("payment_confirmations", "confirmation"), same & near)
    joined = joined.select(F.col("request_key").alias("transaction_id"), tp.status_of("request_otp", "confirmation_otp"), *PAIR)
    runner.run(joined, runner.folder_sink(f"{work}/pairs/found=joined"), f"{work}/checkpoint", "append")
    # Copies of a record pair up identically, and a late pair may have been found before.
    return runner.read_appended(spark, f"{work}/pairs").drop("found").dropDuplicates(PAIR)


ROUTED = "topic string, partition int, offset bigint, row_id string, column string, value string, target_table string"


def route_to_tables(spark: SparkSession, path: str, routes: dict = tp.DEFAULT_ROUTES, work_dir: str | None = None) -> DataFrame:
    """Route open-record cells to one folder per target table, ``tables/target_table=<name>``.
    Inside it each batch has its own folder, which a repeated batch replaces."""
    work = work_dir or scratch_path(spark, "routed-cells")

    def write(batch: DataFrame, batch_id: int) -> None:
        cells = tp.route_cells(tp.open_record_cells(batch, tuple(routes)), routes).withColumn(runner.BATCH_COL, F.lit(batch_id))
        writer = cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("target_table", runner.BATCH_COL).parquet(f"{work}/tables")

    s = record_stream(spark, path).where(F.col("topic").isin(*routes))
    runner.run(s, NewRecordsSink(write, f"{work}/seen", ["topic", "partition"]), f"{work}/checkpoint")
    tables = f"{work}/tables"
    out = spark.read.schema(ROUTED).parquet(tables) if runner.has_rows(spark, tables) else spark.createDataFrame([], ROUTED)
    return out.select("target_table", "topic", "partition", "offset", "row_id", "column", "value")


PUBLISHED_COLUMNS = ["topic", "partition", "offset", "key", "transaction_id", "created_time", "amount", "otp"]


def publish_payments_together(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Publish both decoded payment feeds. One commit covers all rows of a batch, so a reader
    sees both feeds of a batch or neither."""
    decoded = tp.decode_payments(record_stream(spark, path), dedupe=False)
    return _published(decoded, out_dir or scratch_path(spark, "published-payments"), PUBLISHED_COLUMNS)
