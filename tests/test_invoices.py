import json
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keelson.operators import invoices as inv
from keelson.operators.recommendations import card_recommendations, pairs_bought
from keelson.plans import invoices as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("shipments", jobs.SHIPMENTS_SQL),
    ("loyalty_notifications", jobs.LOYALTY_NOTIFICATIONS_SQL),
    ("mask_invoices", jobs.MASK_INVOICES_SQL),
    ("flatten_invoices", jobs.FLATTEN_INVOICES_SQL),
    ("loyalty_totals", jobs.LOYALTY_TOTALS_SQL),
    ("invoice_total_check", jobs.INVOICE_TOTAL_CHECK_SQL),
    ("store_daily_revenue", jobs.STORE_DAILY_REVENUE_SQL),
    ("item_sales_by_state", jobs.ITEM_SALES_BY_STATE_SQL),
    ("distinct_cards_per_store", jobs.DISTINCT_CARDS_PER_STORE_SQL),
    ("invoice_null_audit", jobs.INVOICE_NULL_AUDIT_SQL),
    ("invoice_event_time", jobs.INVOICE_EVENT_TIME_SQL),
    ("invoice_times_utc", jobs.INVOICE_TIMES_UTC_SQL),
    ("largest_invoices", jobs.LARGEST_INVOICES_SQL),
    ("delivery_like_flag", jobs.DELIVERY_LIKE_FLAG_SQL),
    ("scrub_item_descriptions", jobs.SCRUB_ITEM_DESCRIPTIONS_SQL),
    ("store_window_counts", jobs.STORE_WINDOW_COUNTS_SQL),
    ("invoice_fanout", jobs.INVOICE_FANOUT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_invoice_jobs_match_sql(spark, sf001, odd, name, sql):
    for d in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, d), duck(d, sql))


def test_prime_invoice_assembly(spark):
    headers = spark.createDataFrame([(0, 1, "INV1", "S1"), (0, 2, "INV2", "S1")], "partition int, offset long, invoice_number string, store_id string")
    lines = spark.createDataFrame(
        [(0, 1, 100.0, 2), (0, 1, 200.0, 1), (0, 1, None, 3)], "partition int, offset long, item_price double, item_qty int"
    )
    got = {r.invoice_number: r for r in inv.assemble_invoices(headers, lines).collect()}
    a = got["INV1"]
    assert (a.total_amount, a.number_of_items, a.cgst, a.sgst, a.cess) == (400.0, 3, 10.0, 10.0, 0.5)
    assert a.total_amount * inv.LOYALTY_FACTOR == 8.0
    b = got["INV2"]
    assert (b.total_amount, b.number_of_items) == (0.0, 0)


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_card_partitions_follow_java_hash(spark, odd):
    out, rejects = jobs.assign_card_partitions(spark, odd, 8)
    rows = out.collect()
    assert rows
    for r in rows:
        assert r.target_partition == java_hash(r.customer_card_no) % 8
    recs = spark.read.parquet(f"{odd}/pos_invoices.parquet").dropDuplicates(["partition", "offset"])
    assert rejects.get["rejected_null_card"] == recs.where(F.col("customer_card_no").isNull()).count()


def test_encoded_notifications_leave_out_nulls(spark, odd):
    notes = jobs.loyalty_notifications(spark, odd).collect()
    enc = {(r.partition, r.offset): r for r in jobs.encode_notifications(spark, odd).collect()}
    assert len(enc) == len(notes)
    for n in notes:
        e = enc[(n.partition, n.offset)]
        obj = json.loads(e.value)
        expected = {
            "InvoiceNumber": n.invoice_number,
            "CustomerCardNo": n.customer_card_no,
            "TotalAmount": n.total_amount,
            "EarnedLoyaltyPoints": n.earned_loyalty_points,
        }
        assert obj == {k: v for k, v in expected.items() if v is not None}
        assert e.key == n.customer_card_no


def test_approximate_reports_within_bounds(spark, sf001):
    exact = {r.store_id: r.distinct_cards for r in jobs.distinct_cards_per_store(spark, sf001).collect()}
    approx = {r.store_id: r.approx_cards for r in jobs.approx_distinct_cards_per_store(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    import math

    vals = duck(sf001, f'SELECT store_id, total_amount FROM ({jobs.RECORDS_SQL}) WHERE total_amount IS NOT NULL')
    by_store = vals.groupby("store_id")["total_amount"].apply(sorted).to_dict()
    for r in jobs.approx_invoice_total_quantiles(spark, sf001).collect():
        xs = by_store[r.store_id]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks)


def test_closed_windows_hold_all_their_invoices(spark, sf001):
    found = jobs.final_store_window_counts(spark, sf001)
    newest = spark.read.parquet(f"{sf001}/pos_invoices.parquet").agg(F.max("created_time")).first()[0]
    # A window closes once the newest invoice is a minute past its end.
    closed = f"SELECT * FROM ({jobs.STORE_WINDOW_COUNTS_SQL}) WHERE epoch_ms(window_end) <= {newest - 60_000}"
    assert_same(found, duck(sf001, closed))


def test_recommendations_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(jobs.card_item_recommendations(spark, d), duck(d, jobs.CARD_ITEM_RECOMMENDATIONS_SQL))


def test_recommendations_do_not_depend_on_the_blocks(spark, odd):
    invoices = spark.read.parquet(f"{odd}/pos_invoices.parquet")
    found = card_recommendations(invoices, cards_a_block=20, items_a_block=300)
    assert_same(found, duck(odd, jobs.CARD_ITEM_RECOMMENDATIONS_SQL))
    assert card_recommendations(invoices.limit(0)).count() == 0


def test_item_pairs_are_counted_without_joining_cards(spark, sf0001):
    baskets = {"a": [*range(30)], "b": [3, 7], "c": [7], "d": [0, 3, 29]}
    bought = spark.createDataFrame([(c, i) for c, items in baskets.items() for i in items], "customer_card_no string, item long")
    expected = Counter(pair for items in baskets.values() for pair in combinations(items, 2))
    assert {(r.item, r.other): r.both for r in pairs_bought(bought).collect()} == expected
    plan = jobs.card_item_recommendations(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join [customer_card_no" not in plan


def test_fanout_side_outputs_and_restart(spark, odd, tmp_dir):
    from keelson.streaming import invoices as inv_stream

    full = spark.read.parquet(f"{odd}/pos_invoices.parquet")
    src = f"{tmp_dir}/src"
    full.where(F.pmod(F.xxhash64("offset"), F.lit(2)) == 0).write.parquet(f"{src}/b=1")
    work = f"{tmp_dir}/fan"
    inv_stream.invoice_fanout(spark, src, work)
    full.where(F.pmod(F.xxhash64("offset"), F.lit(2)) == 1).write.parquet(f"{src}/b=2")
    analytics = inv_stream.invoice_fanout(spark, src, work)
    assert_same(analytics, duck(odd, jobs.INVOICE_FANOUT_SQL))
    ship = spark.read.parquet(f"{work}/out/shipments").drop("batch_id")
    assert_same(ship, duck(odd, jobs.SHIPMENTS_SQL))
    loyal = spark.read.parquet(f"{work}/out/loyalty").drop("batch_id")
    assert_same(loyal, duck(odd, jobs.LOYALTY_NOTIFICATIONS_SQL))
    assert "customer_card_no" not in analytics.columns
