"""Property tests on small generated inputs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions.text import java_string_hash, normalize_label
from keelson.functions.time import millis_to_iso_utc, millis_to_utc_date
from keelson.operators import indicators as ind

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_hash(s):
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_java_hash_matches_definition(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r.h for r in df.select(java_string_hash("s").alias("h")).collect()]
    assert got == [java_hash(w) for w in words]


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**13), max_value=10**13), min_size=1, max_size=20))
def test_utc_text_and_date(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    rows = df.select("ms", millis_to_iso_utc("ms").alias("t"), millis_to_utc_date("ms").alias("d")).collect()
    for r in rows:
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ms)
        assert r.t == when.strftime("%Y-%m-%dT%H:%M:%S.") + f"{when.microsecond // 1000:03d}Z"
        assert r.d == when.date()


@SETTINGS
@given(st.lists(st.text(alphabet=" aBc\tÄ_x", max_size=10), min_size=1, max_size=10))
def test_normalize_is_idempotent(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    once = df.select(normalize_label("s").alias("a"))
    twice = once.select("a", normalize_label("a").alias("b")).collect()
    assert all(r.a == r.b for r in twice)


@SETTINGS
@given(st.lists(st.floats(min_value=1.0, max_value=1000.0), min_size=25, max_size=40))
def test_drawdown_bounds_and_no_look_ahead(spark, prices):
    rows = [("T", dt.date(2020, 1, 1) + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    full = df.select("date", ind.drawdown(20).alias("dd"), ind.max_drawdown(20).alias("mdd"), ind.rsi(14).alias("rsi")).collect()
    for r in full:
        if r.dd is not None:
            assert r.mdd <= r.dd + 1e-12 and r.dd <= 0
        assert 0 <= r.rsi <= 100
    cut = df.where(F.col("date") < rows[-5][1])
    part = {r.date: r for r in cut.select("date", ind.drawdown(20).alias("dd"), ind.max_drawdown(20).alias("mdd"), ind.rsi(14).alias("rsi")).collect()}
    for r in full:
        if r.date in part:
            p = part[r.date]
            assert (p.dd, p.mdd, p.rsi) == (r.dd, r.mdd, r.rsi) or all(
                (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b)) for a, b in ((p.dd, r.dd), (p.mdd, r.mdd), (p.rsi, r.rsi))
            )
