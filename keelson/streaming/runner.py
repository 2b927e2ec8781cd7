"""Running streaming queries to completion with exactly-once, per-batch output."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


def stream_path(path: str) -> str:
    """A file source watches folders or globs; a single landed file is named by a one-name
    glob so the same code streams a folder of batches or one file."""
    head, _, tail = path.rstrip("/").rpartition("/")
    if "." in tail and not any(ch in tail for ch in "*?[{"):
        return f"{head}/{{{tail}}}"
    return path


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than in executor memory, unless the session names
    a provider: jobs that remember every record outgrow the heap."""
    name = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(name).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(name, ROCKSDB)


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", files_per_trigger=None):
    """Stream the files landed under ``path`` with a fixed schema (no inference on streams)."""
    keep_state_on_disk(spark)
    path = stream_path(path)
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by=None) -> None:
    """Write one micro-batch into its own folder; a replayed batch overwrites itself."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


class FolderSink:
    """``foreachBatch`` sink writing each micro-batch into ``<root>/batch_id=<n>``."""

    def __init__(self, root: str, partition_by=None):
        self.root = root
        self.partition_by = partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.root, batch_id, self.partition_by)


def folder_sink(root: str, partition_by=None) -> FolderSink:
    return FolderSink(root, partition_by)


def has_rows(spark: SparkSession, root: str) -> bool:
    """Whether any Parquet file lies under ``root``."""
    try:
        spark.read.parquet(root).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def run(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    until_done: bool = True,
    name: str | None = None,
):
    """Start ``stream`` with a ``foreachBatch`` sink and, by default, drain all available
    input (``availableNow``) before returning. Restarting with the same checkpoint resumes
    after the last committed batch. A folder sink that received no rows gets an empty
    batch with the stream's schema, so readers always find it."""
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    if until_done:
        q.awaitTermination()
        spark = stream.sparkSession
        if isinstance(on_batch, FolderSink) and not has_rows(spark, on_batch.root):
            on_batch(spark.createDataFrame([], stream.schema), -1)
    return q


class KeyedTable:
    """The newest row of every key, stored as the changed rows of each batch.

    Every ``merge_every`` batches, all rows so far are merged into one folder and later changes go
    to a folder of their own, so reading the table opens the last merge and the few batches after
    it. A merge counts once its marker is written. A replayed batch writes the same folders again."""

    def __init__(self, root: str, key: str | list[str], merge_every: int = 16):
        self.root, self.merge_every = root, merge_every
        self.keys = [key] if isinstance(key, str) else list(key)

    def _merge_before(self, batch_id: int) -> int:
        return max(batch_id, 0) // self.merge_every * self.merge_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's changed rows, one for each key."""
        merge = self._merge_before(batch_id)
        if batch_id == merge > 0:
            write_batch(self.read(rows.sparkSession, before=batch_id), f"{self.root}/merged", merge)
            write_batch(rows.sparkSession.range(1), f"{self.root}/merges", merge)
        write_batch(rows, f"{self.root}/changes/since={merge}", batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table as it is now, or as it was ``before`` a batch; None if nothing was written yet."""
        if before is not None:
            merge = self._merge_before(before - 1)
        elif has_rows(spark, f"{self.root}/merges"):
            merge = spark.read.parquet(f"{self.root}/merges").agg(F.max(BATCH_COL)).first()[0]
        else:
            merge = 0
        parts = []
        if merge:
            merged = spark.read.parquet(batch_folder(f"{self.root}/merged", merge))
            parts.append(merged.withColumn(BATCH_COL, F.lit(-1)))
        if has_rows(spark, f"{self.root}/changes/since={merge}"):
            changes = spark.read.parquet(f"{self.root}/changes/since={merge}")
            parts.append(changes if before is None else changes.where(F.col(BATCH_COL) < before))
        if not parts:
            return None
        rows = reduce(DataFrame.unionByName, parts)
        newest = F.max_by(F.struct(*[c for c in rows.columns if c != BATCH_COL]), BATCH_COL)
        return rows.groupBy(*self.keys).agg(newest.alias("_row")).select("_row.*")


class ChangelogSink(FolderSink):
    """``foreachBatch`` sink for streams that give each changed key's new row once per batch."""

    def __init__(self, root: str, key: str | list[str], merge_every: int = 16):
        super().__init__(f"{root}/changes")
        self.table = KeyedTable(root, key, merge_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)


def changelog_sink(root: str, key: str | list[str]) -> ChangelogSink:
    return ChangelogSink(root, key)


def read_changelog_state(spark: SparkSession, root: str, key: str | list[str]) -> DataFrame:
    """The newest row per key of a :class:`ChangelogSink` that has been run."""
    return KeyedTable(root, key).read(spark)


class CommittedSink:
    """``foreachBatch`` sink whose batches appear to readers whole or not at all, however many
    folders they fill: the batch's number is committed after all its rows are written."""

    def __init__(self, root: str, partition_by=None):
        self.root, self.partition_by = root, partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.root}/data", batch_id, self.partition_by)
        write_batch(batch.sparkSession.range(1), f"{self.root}/commits", batch_id)


def read_committed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The committed rows of a :class:`CommittedSink` with the given columns; none before its first batch."""
    if not has_rows(spark, f"{root}/commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.parquet(f"{root}/commits").select(BATCH_COL)
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COL, IntegerType())])).parquet(f"{root}/data")
    return rows.join(commits, BATCH_COL, "left_semi").select(*schema.names)


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a per-batch folder sink, without the batch column."""
    df = spark.read.parquet(root)
    return df.drop(BATCH_COL)
