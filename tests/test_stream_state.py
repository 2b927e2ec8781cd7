"""What streams keep between runs: join state, archived payments and ranges of read offsets."""

import pytest
from pyspark.sql import functions as F
from keelson.streaming import runner
from keelson.streaming import topics as tps
from keelson.streaming.offsets import STRIDE, NewRecordsSink, SeenOffsets, merged_by_block, merged_ranges


def test_ranges_merge_when_they_touch(spark):
    ranges = spark.createDataFrame([(0, 5, 7), (0, 1, 4), (0, 9, 9), (0, 2, 3), (1, 8, 8)], "partition int, first long, last long")
    assert sorted(map(tuple, merged_ranges(ranges, ["partition"]).collect())) == [(0, 1, 7), (0, 9, 9), (1, 8, 8)]


def test_offsets_are_kept_as_ranges(spark, tmp_dir):
    seen = SeenOffsets(f"{tmp_dir}/seen")
    wide = 1 << 20
    batches = [[*range(40), *range(wide - 5, wide + 5)], [38, 39, 40, 41, 60, wide, wide + 5], [50, 3, 60, 61]]
    new = []
    for k, offsets in enumerate(batches):
        rows = [(0, o) for o in offsets] * 2
        batch = spark.createDataFrame(rows, "partition int, offset long")
        new.append(sorted(r.offset for r in seen.unseen(batch, k).collect()))
        seen.remember(batch, k)
    assert new == [batches[0], [40, 41, 60, wide + 5], [50, 61]]
    ranges = spark.read.parquet(runner.batch_folder(f"{tmp_dir}/seen", 2))
    assert sorted(tuple(r)[1:] for r in ranges.collect()) == [(0, 41), (50, 50), (60, 61), (wide - 5, wide + 5)]


def test_first_batch_is_not_compared_with_earlier_ones(spark, tmp_dir):
    batch = spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (0, None, None), (1, 1, "b")], "partition int, offset long, text string")
    new = SeenOffsets(f"{tmp_dir}/seen").unseen(batch, 0)
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan, plan
    assert sorted(map(tuple, new.collect()), key=str) == [(0, 1, "a"), (0, None, None), (1, 1, "b")]


def test_a_batch_that_failed_while_writing_is_handed_over_again(spark, tmp_dir):
    written, failing = {}, {0, 1}

    def write(batch, batch_id):
        if batch_id in failing:
            failing.remove(batch_id)
            raise OSError("made up for the test")
        written[batch_id] = sorted(r.offset for r in batch.collect())

    for batch_id, offsets in enumerate([[1, 2, 2, 4], [2, 3, 3, 4, 5]]):
        batch = spark.createDataFrame([(0, o) for o in offsets], "partition int, offset long")
        with pytest.raises(OSError):
            NewRecordsSink(write, f"{tmp_dir}/seen")(batch, batch_id)
        NewRecordsSink(write, f"{tmp_dir}/seen")(batch, batch_id)
    assert written == {0: [1, 2, 4], 1: [3, 5]}


def test_ranges_merge_across_many_blocks(spark):
    ranges = [(0, 5, 3 * STRIDE - 1), (0, 3 * STRIDE, 3 * STRIDE + 9), (0, STRIDE + 1, STRIDE + 2), (0, 5 * STRIDE - 1, 5 * STRIDE - 1), (1, 3, 3), (1, -1, 0)]
    found = merged_by_block(spark.createDataFrame(ranges, "partition int, first long, last long"), ["partition"])
    assert sorted(map(tuple, found.collect())) == [(0, 5, 3 * STRIDE + 9), (0, 5 * STRIDE - 1, 5 * STRIDE - 1), (1, -1, 0), (1, 3, 3)]


def test_no_task_gets_all_offsets_when_each_has_a_gap(spark, tmp_dir):
    batch = spark.range(2000).select(F.lit(0).alias("partition"), (F.col("id") * (STRIDE // 50)).alias("offset"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        SeenOffsets(f"{tmp_dir}/seen").remember(batch, 0)
    finally:
        spark.conf.unset(setting)
    by_task = spark.read.parquet(f"{tmp_dir}/seen").groupBy(F.input_file_name()).count()
    sizes = [r["count"] for r in by_task.collect()]
    assert sum(sizes) == 2000 and max(sizes) < 1000, sizes


def test_each_table_has_its_own_folder(spark, odd, tmp_dir):
    cells = tps.route_to_tables(spark, f"{odd}/topic_records.parquet", work_dir=tmp_dir)
    for table in ("employee", "customers", "signups"):
        own = spark.read.parquet(f"{tmp_dir}/tables/target_table={table}")
        assert own.count() == cells.where(F.col("target_table") == table).count() > 0


def test_uncommitted_batches_stay_hidden(spark, tmp_dir):
    sink = runner.CommittedSink(tmp_dir, ["topic"])
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "topic string, n int")
    assert runner.read_committed(spark, tmp_dir, rows.schema).count() == 0
    sink(rows, 0)
    runner.write_batch(rows.where("topic = 'a'"), f"{tmp_dir}/data", 1, ["topic"])
    assert sorted(map(tuple, runner.read_committed(spark, tmp_dir, rows.schema).collect())) == [("a", 1), ("b", 2)]
    sink(rows, 1)
    assert runner.read_committed(spark, tmp_dir, rows.schema).count() == 4
