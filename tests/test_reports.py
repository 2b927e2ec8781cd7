import math

import pytest
from pyspark.sql import functions as F

from keelson.operators import reports
from keelson.plans import documents, ticks, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (ticks, "tick_average", ticks.TICK_AVERAGE_SQL),
    (documents, "document_word_count", documents.DOCUMENT_WORD_COUNT_SQL),
    (documents, "stream_word_count", documents.STREAM_WORD_COUNT_SQL),
    (warehouse, "top_balance_by_segment", warehouse.TOP_BALANCE_BY_SEGMENT_SQL),
    (warehouse, "high_balance_self_join", warehouse.HIGH_BALANCE_SELF_JOIN_SQL),
    (warehouse, "nth_highest_balance", warehouse.NTH_HIGHEST_BALANCE_SQL),
    (warehouse, "balance_dense_rank", warehouse.BALANCE_DENSE_RANK_SQL),
    (warehouse, "orders_with_customer", warehouse.ORDERS_WITH_CUSTOMER_SQL),
    (warehouse, "segment_order_totals", warehouse.SEGMENT_ORDER_TOTALS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_jobs_match_sql(spark, sf001, odd, mod, name, sql):
    for d in (sf001, odd):
        assert_same(getattr(mod, name)(spark, d), duck(d, sql))


def test_dense_rank_with_ties_nulls_and_wide_values(spark):
    rows = [(1, "A", 5.5), (2, "A", 5.5), (3, "A", 5.25), (4, "A", -3.0), (5, "A", None), (6, None, 1.0), (7, None, 1.0), (8, "B", 100.75)]
    df = spark.createDataFrame(rows, "c_custkey long, c_mktsegment string, c_acctbal double")
    got = {r.c_custkey: r.rank for r in reports.dense_rank_desc(df, "c_mktsegment", "c_acctbal").collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1, 7: 1, 8: 1}


def test_tick_average_carries_buffer(spark):
    ten_s = 10_000_000
    rows = []
    for i in range(12):
        # twelve ticks, one per interval, prices 1..12; the buffer keeps the last ten
        rows.append(("S", 0, float(i + 1), 0, i, i * ten_s))
    df = spark.createDataFrame(rows, "symbol string, tick_time long, last_traded_price double, partition int, offset long, t long")
    df = df.withColumn("arrival_time", F.timestamp_micros("t")).drop("t")
    got = [r.avg_price for r in ticks.tk.tick_average(df).orderBy("interval_start").collect()]
    expect = [math.floor(sum(range(max(1, k - 9), k + 1)) / min(k, 10) + 0.5) for k in range(1, 13)]
    assert got == expect


def test_tick_quantiles_within_rank_bounds(spark, sf001):
    vals = duck(sf001, 'SELECT symbol, CAST(to_timestamp(tick_time / 1000) AS DATE) AS day, last_traded_price AS p FROM (SELECT DISTINCT ON ("partition", "offset") * FROM ticks) WHERE last_traded_price IS NOT NULL')
    groups = {(s, d.date()): sorted(g["p"]) for (s, d), g in vals.groupby(["symbol", "day"])}
    out = ticks.approx_tick_price_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        xs = groups[(r.symbol, r.day)]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            assert any(abs(i + 1 - target) <= 0.01 * n + 1 for i, x in enumerate(xs) if x == v)
