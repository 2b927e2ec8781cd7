import pyspark.sql.functions as F

from keelson.operators import ads
from keelson.operators import ticks as tk
from keelson.plans import invoices
from keelson.streaming import invoices as inv_stream
from keelson.streaming import sessions
from tests.oracle import assert_same


def test_stream_loyalty_equals_batch_in_one_pass(spark, odd, tmp_dir):
    got = inv_stream.loyalty_totals_stream(spark, f"{odd}/pos_invoices.parquet", f"{tmp_dir}/w")
    assert_same(got, invoices.loyalty_totals(spark, odd).toPandas())


def test_stream_ticks_equal_batch(spark, sf001, tmp_dir):
    got = sessions.tick_average_stream(spark, f"{sf001}/ticks.parquet", f"{tmp_dir}/t")
    got = got.select("symbol", (F.col("trigger_time") - F.expr("INTERVAL 10 SECONDS")).alias("interval_start"), "avg_price")
    want = tk.tick_average(spark.read.parquet(f"{sf001}/ticks.parquet")).toPandas()
    assert_same(got, want)


def test_stream_sessions_agree_on_closed_sessions(spark, sf001, tmp_dir):
    got = sessions.run_session_counts(spark, f"{sf001}/user_clicks.parquet", f"{tmp_dir}/s")
    batch = ads.user_sessions(spark.read.parquet(f"{sf001}/user_clicks.parquet"))
    latest = spark.read.parquet(f"{sf001}/user_clicks.parquet").agg(F.max("created_time")).collect()[0][0]
    closed = batch.where(F.unix_millis("session_end") + 6 * 60_000 <= F.lit(latest) - 6 * 60_000)
    got_closed = got.join(closed.select("user_id", "session_start"), ["user_id", "session_start"], "left_semi")
    assert_same(got_closed, closed.toPandas())
