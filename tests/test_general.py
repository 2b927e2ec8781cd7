import os

import pytest
from pyspark.sql import functions as F

from keelson.operators.reports import sort_rows
from keelson.sources import files
from keelson.sources import topics as tsrc


def test_csv_drop_malformed_is_stable_under_projection(spark, tmp_dir):
    path = os.path.join(tmp_dir, "people.csv")
    with open(path, "w") as f:
        # made-up rows for the test: the second has a bad age, the third a bad income
        f.write("1,F,100.5\n2,M,notanumber\nx,M,7.0\n4,F,3.5\n")
    df = files.csv_drop_malformed(spark, path, "id int, gender string, income double")
    assert df.count() == 2
    assert df.select("gender").count() == 2
    assert sorted(r.id for r in df.collect()) == [1, 4]


def test_csv_scan_names_by_position(spark, tmp_dir):
    path = os.path.join(tmp_dir, "c.csv")
    with open(path, "w") as f:
        f.write("1,a\n2,b\n")
    df = files.csv_scan(spark, path, ["n", "s"])
    assert df.columns == ["n", "s"] and dict(df.dtypes)["n"] == "int"


def test_files_to_records(spark, tmp_dir):
    d = os.path.join(tmp_dir, "files")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("x\ny\n")
    with open(os.path.join(d, "b.txt"), "w") as f:
        f.write("z")
    by_file = {r.key: r.value for r in files.files_to_records(spark, d, "file").collect()}
    assert by_file == {"a.txt": "x\ny\n", "b.txt": "z"}
    by_line = sorted((r.file_name, r.key, r.value) for r in files.files_to_records(spark, d, "line").collect())
    assert by_line == [("a.txt", 0, "x"), ("a.txt", 1, "y"), ("b.txt", 0, "z")]


def test_route_by_key(spark):
    df = spark.createDataFrame([("1",), ("4",), ("-3",)], "k string")
    got = [r.target_partition for r in tsrc.route_by_key(df, "k", 2, "parity").collect()]
    assert got == [1, 0, 1]
    bad = spark.createDataFrame([("x",)], "k string")
    with pytest.raises(Exception):
        tsrc.route_by_key(bad, "k", 2, "parity").collect()


def test_sort_in_both_directions(spark):
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "id int, s string")
    assert [r.id for r in sort_rows(rows, ["s", "id"], [True, False]).collect()] == [3, 1, 2]
    assert [r.id for r in sort_rows(rows, ["id"]).collect()] == [1, 2, 3]
