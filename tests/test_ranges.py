"""Balanced ranges of skewed columns, numbered lines of large files and files by range."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from keelson.plans import invoices as jobs
from keelson.sources import bars, files, ranges


def check(values, found, wanted):
    """Every row lies in one range, and only single values may crowd a range."""
    assert [r.range_no for r in found] == list(range(1, len(found) + 1))
    assert found[0].lower is None and found[-1].upper is None
    assert [r.lower for r in found[1:]] == [r.upper for r in found[:-1]]
    known = [v for v in values if v is not None]
    assert len(found) == min(wanted, len(set(known)))
    inside = [[v for v in known if (r.lower is None or r.lower <= v) and (r.upper is None or v < r.upper)] for r in found]
    nulls = len(values) - len(known)
    assert [r.rows for r in found] == [len(x) + (0 if k else nulls) for k, x in enumerate(inside)]
    middle = median(map(len, inside))
    assert all(len(x) <= 2 * middle or len(set(x)) == 1 for x in inside)


@pytest.mark.parametrize("kind", ["normal", "skewed", "heavy", "few", "one"])
def test_ranges_are_balanced(spark, kind):
    rng = random.Random(kind)
    draw = {
        "normal": lambda: rng.gauss(100, 20), "skewed": lambda: rng.paretovariate(0.7), "few": lambda: float(rng.randrange(7)),
        "heavy": lambda: rng.choice([0.0, 0.0, 9.99, rng.uniform(0, 50), rng.uniform(0, 50)]), "one": lambda: 4.0,
    }[kind]
    values = [draw() for _ in range(5000)] + [None] * 300
    rows = spark.createDataFrame([(v,) for v in values], "amount double").repartition(4)
    check(values, ranges.balanced_ranges(rows, "amount").collect(), 20)


def test_invoice_ranges(spark, sf001, odd):
    for d in (sf001, odd):
        values = [r[0] for r in spark.read.parquet(f"{d}/pos_invoices.parquet").select("total_amount").collect()]
        check(values, jobs.balanced_read_ranges(spark, d).collect(), 20)


def test_lines_of_a_large_file_are_numbered_by_many_tasks(spark, tmp_path):
    lines = [f"{k} {'é' * (k % 40)}\r" for k in range(5000)]
    (tmp_path / "a.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.txt").write_bytes(b"x\n\ny\n")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, 20_000)
    try:
        found = files.files_to_records(spark, str(tmp_path), "line")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set(name, before)
    assert got == [("a.txt", k, v) for k, v in enumerate(lines)] + [("b.txt", 0, "x"), ("b.txt", 1, ""), ("b.txt", 2, "y")]


def test_one_ticker_and_month_lie_in_few_files(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/daily_bars.parquet").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        bars.orc_export(rows, f"{tmp_path}/orc", ["ticker", "date"], ["ticker"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    back = spark.read.orc(f"{tmp_path}/orc").withColumn("file", F.input_file_name())
    assert back.select("file").distinct().count() == 8
    spread = back.groupBy("ticker", F.trunc("date", "month")).agg(F.count_distinct("file").alias("n"))
    assert spread.agg(F.max("n")).first()[0] <= 2
