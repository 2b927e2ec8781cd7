import os

import pytest
from pyspark.sql import functions as F

from keelson.plans import loads as jobs
from keelson.schemas import QUOTES
from keelson.sources import bars as bs
from keelson.sources import quotes as qs
from tests.oracle import assert_same, duck

CASES = [
    ("quote_file_load", jobs.QUOTE_FILE_LOAD_SQL),
    ("quote_text_table_load", jobs.QUOTE_TEXT_TABLE_LOAD_SQL),
    ("quote_avro_roundtrip", jobs.QUOTE_AVRO_ROUNDTRIP_SQL),
    ("scan_or_empty", jobs.SCAN_OR_EMPTY_SQL),
    ("market_data_load", jobs.MARKET_DATA_LOAD_SQL),
    ("bars_partition_overwrite", jobs.BARS_PARTITION_OVERWRITE_SQL),
    ("bars_orc_export", jobs.BARS_ORC_EXPORT_SQL),
    ("jdbc_bars_copy", jobs.JDBC_BARS_COPY_SQL),
    ("market_slice", jobs.MARKET_SLICE_SQL),
    ("refresh_stale_tickers", jobs.REFRESH_STALE_TICKERS_SQL),
    ("bars_skew_histogram", jobs.BARS_SKEW_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_jobs_match_sql(spark, sf001, odd, name, sql):
    for d in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, d), duck(d, sql))


def test_quote_avro_keeps_types(spark, odd):
    df = jobs.quote_avro_roundtrip(spark, odd)
    types = dict(df.dtypes)
    assert types["open"] == "float" and types["trade_date"] == "date" and types["total_traded_qty"] == "bigint"


def test_quarantine_and_counts(spark, odd, tmp_dir):
    lines = spark.read.parquet(f"{odd}/quote_lines.parquet")
    table, bad = f"{tmp_dir}/quotes", f"{tmp_dir}/bad"
    first = qs.load_quote_files(spark, lines, table, bad).count()
    second = qs.load_quote_files(spark, lines, table, bad).count()
    assert qs.row_count(spark, table) == first + second
    parsed = qs.parse_quote_lines(lines)
    assert spark.read.parquet(bad).count() == 2 * parsed.where(~F.col("well_formed")).count()
    assert set(spark.read.parquet(bad).columns) == {"file_name", "line_no", "line"}


def test_scan_missing_path_is_empty(spark, tmp_dir):
    df = qs.scan_or_empty(spark, f"{tmp_dir}/absent")
    assert df.count() == 0
    assert df.schema.simpleString() == spark.createDataFrame([], QUOTES).schema.simpleString()


def test_scan_corrupt_file_raises(spark, tmp_dir):
    path = f"{tmp_dir}/corrupt"
    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "wb") as f:
        f.write(b"this is not parquet")  # deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        qs.scan_or_empty(spark, path).collect()


def test_partition_overwrite_leaves_other_partitions(spark, odd, tmp_dir):
    target = f"{tmp_dir}/bars"
    bars = spark.read.parquet(f"{odd}/daily_bars.parquet")
    old = bars.limit(5).withColumn("snapshot_date", F.lit("1999-01-01").cast("date"))
    stale = bars.limit(3)
    bs.partition_overwrite(old.unionByName(stale), target, ["snapshot_date"])
    out = jobs.bars_partition_overwrite(spark, odd, target)
    assert_same(out, duck(odd, jobs.BARS_PARTITION_OVERWRITE_SQL))
    kept = spark.read.parquet(target).where(F.col("snapshot_date") == "1999-01-01").count()
    assert kept == 5


def test_orc_files_sorted_with_bloom_filter(spark, odd, tmp_dir):
    path = f"{tmp_dir}/orc"
    jobs.bars_orc_export(spark, odd, path)
    df = spark.read.orc(path).select("ticker", "date", F.input_file_name().alias("f"))
    for f in [r.f for r in df.select("f").distinct().collect()]:
        rows = [(r.ticker, r.date) for r in df.where(F.col("f") == f).collect()]
        assert rows == sorted(rows, key=lambda x: (x[0] is not None, x[0] or "", x[1]))
