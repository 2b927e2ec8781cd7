"""Small hand-built cases for the stream operators (rows invented for the tests)."""

import json
import os

from keelson.operators import ads, invoices
from keelson.plans import employees as emp_jobs
from keelson.plans.loads import QUOTE_FILE_LOAD_SQL
from keelson.sources import files, quotes
from keelson.streaming import employees as es
from tests.oracle import assert_same, duck

ENV = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def _record(topic, offset, key, **fields):
    return key, json.dumps(fields), topic, 3, offset, None


def test_equal_click_counts_rank_by_name(spark):
    counts = spark.createDataFrame([(n, c) for n, c in zip("QXCMA", (4, 9, 4, 1, 4), strict=True)], "news_type string, clicks long")
    assert [r.news_type for r in sorted(ads.top_news_types(counts).collect())] == ["X", "A", "C"]


def test_window_edges_belong_to_the_later_window(spark):
    """Millisecond edges of one window, a copy, and times that are null, zero or negative."""
    size = 5 * 60_000
    times = [0, None, -5, size - 1, size, size, 2 * size - 1, 2 * size]
    rows = [("kiosk", t, 7, k) for k, t in enumerate(times)] + [("kiosk", size, 7, 4)]
    df = spark.createDataFrame(rows, "store_id string, created_time long, partition int, offset long")
    found = {r.window_start.timestamp(): r.invoice_count for r in invoices.store_window_counts(df).collect()}
    assert [found[k] for k in sorted(found)] == [1, 3, 1]


def test_people_per_age_stream(spark, odd, tmp_dir):
    got = es.people_per_age_stream(spark, f"{odd}/employee_changes.parquet", f"{tmp_dir}/ages")
    assert_same(got, duck(odd, emp_jobs.PEOPLE_PER_AGE_SQL))


def test_quote_files_scan(spark, odd, tmp_dir):
    lines = duck(odd, "SELECT file_name, line_no, line FROM quote_lines ORDER BY file_name, line_no")
    folder = f"{tmp_dir}/quotes"
    os.makedirs(folder)
    for name, g in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(g["line"]) + "\n")
    got = quotes.quotes_scan(spark, folder)
    assert_same(got, duck(odd, QUOTE_FILE_LOAD_SQL))


def test_frame_ingest_matches_by_name(spark):
    import pandas as pd

    pdf = pd.DataFrame({"b": ["x", "y"], "a": [1.5, 2.5], "t": pd.to_datetime(["2020-01-01 10:00:00", "2020-01-02 11:30:00"])})
    df = files.frame_ingest(spark, pdf, "a double, b string, t timestamp")
    assert df.columns == ["a", "b", "t"] and [r.a for r in df.collect()] == [1.5, 2.5]
