"""Which records a stream has read, kept as ranges of offsets without gaps.

Records of a topic partition are numbered, so what has been read of it is mostly one long
range. A copy that arrives much later, or in another run, is still recognised, while the
state grows with the number of gaps instead of the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.records import fill_forward
from keelson.streaming import runner

#: Offsets of one partition that are ordered together.
STRIDE = 1 << 20


def merged_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``ranges`` (keys, ``first``, ``last``) with overlapping and adjoining ones made into one."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    end = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    begins = F.coalesce(F.col("first") > F.col("_reached") + 1, F.lit(True))
    starts = ranges.withColumns({"_reached": reached, "_end": end}).where(begins)
    # A merged range ends where the ranges before the next start had reached.
    last = F.coalesce(F.lead("_reached").over(Window.partitionBy(*keys).orderBy("first")), F.col("_end"))
    return starts.select(*keys, "first", last.alias("last"))


def cut_at_blocks(ranges: DataFrame) -> DataFrame:
    """``ranges`` cut so that each lies in one ``_block`` of offsets."""
    blocks = F.sequence(F.floor(F.col("first") / STRIDE), F.floor(F.col("last") / STRIDE))
    begin = F.col("_block") * STRIDE
    pieces = ranges.withColumn("_block", F.explode(blocks))
    return pieces.withColumns({"first": F.greatest("first", begin), "last": F.least("last", begin + (STRIDE - 1))})


def merged_by_block(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The result of :func:`merged_ranges` without all ranges of a key in one task.

    Ranges are merged block by block. Only those that reach an end of their block, two a block at
    most, can continue in the next one and are merged across blocks."""
    pieces = merged_ranges(cut_at_blocks(ranges), [*keys, "_block"])
    inside = (F.pmod("first", F.lit(STRIDE)) != 0) & (F.pmod("last", F.lit(STRIDE)) != STRIDE - 1)
    return merged_ranges(pieces.withColumn("_block", F.when(inside, F.col("_block"))), [*keys, "_block"]).drop("_block")


class SeenOffsets:
    """Offsets read by the batches of one stream, saved under ``root`` once per batch.

    ``source`` names the columns that identify a numbered log, such as topic and partition. A
    batch that is run again starts from the ranges of the batch before it.
    """

    def __init__(self, root: str, source: Sequence[str] = ("partition",)):
        self.root, self.source = root, list(source)
        self.identity = [*self.source, "offset"]

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The ranges read by all earlier batches."""
        schema = batch.select(*self.source, F.col("offset").alias("first"), F.col("offset").alias("last")).schema
        spark = batch.sparkSession
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(runner.batch_folder(self.root, batch_id - 1))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each record of the batch that no earlier batch has read."""
        records = batch.dropDuplicates(self.identity)
        if batch_id == 0:
            return records
        ids = batch.select(*self.identity).distinct().withColumn("_until", F.lit(None).cast("long")).withColumn("_new", F.lit(True))
        known = self.before(batch, batch_id).select(*self.source, F.col("first").alias("offset"), F.col("last").alias("_until"), F.lit(False).alias("_new"))
        block = F.floor(F.col("offset") / STRIDE)
        # The nearest range that starts at or before an offset tells whether the offset was read.
        both = fill_forward(ids.union(known), self.source, ["offset", "_new"], block, "_until", "_reached")
        copies = both.where(F.col("_new") & (F.col("offset") <= F.col("_reached"))).select(*self.identity)
        return records.join(copies, self.identity, "left_anti")

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Save the ranges read up to and including this batch."""
        read = batch.select(*self.source, F.col("offset").alias("first"), F.col("offset").alias("last"))
        ranges = merged_by_block(self.before(batch, batch_id).unionByName(read), self.source)
        runner.write_batch(ranges, self.root, batch_id)


class NewRecordsSink:
    """``foreachBatch`` sink that hands each record to ``write(batch, batch_id)`` once.

    The offsets are saved before the records are written: that reads the batch in one pass and
    leaves it cached for the steps after it. A batch that is run again replaces its offsets."""

    def __init__(self, write, root: str, source: Sequence[str] = ("partition",)):
        self.write, self.seen = write, SeenOffsets(root, source)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch_id == 0
        if first:
            batch = self.seen.unseen(batch, batch_id)
        batch.persist()
        try:
            self.seen.remember(batch, batch_id)
            self.write(batch if first else self.seen.unseen(batch, batch_id), batch_id)
        finally:
            batch.unpersist()
