import pytest

from keelson.plans import ads, employees, invoices, markets, ticks
from tests.oracle import assert_same, duck

CASES = [
    (ads, "campaigner_click_through", ads.CAMPAIGNER_CLICK_THROUGH_SQL),
    (invoices, "invoice_feed_health", invoices.INVOICE_FEED_HEALTH_SQL),
    (markets, "bar_quality", markets.BAR_QUALITY_SQL),
    (ticks, "tick_minute_bars", ticks.TICK_MINUTE_BARS_SQL),
    (employees, "department_flows", employees.DEPARTMENT_FLOWS_SQL),
    (invoices, "store_channel_mix", invoices.STORE_CHANNEL_MIX_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_added_jobs_match_sql(spark, sf001, odd, mod, name, sql):
    for d in (sf001, odd):
        assert_same(getattr(mod, name)(spark, d), duck(d, sql))


def test_tick_bars_use_trade_time_and_ignore_copies(spark):
    import datetime as dt

    from keelson.operators.ticks import tick_bars
    from keelson.schemas import TICKS

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    late = t0 + dt.timedelta(hours=1)
    rows = [
        ("X", 60_000, 10.0, 0, 1, t0),
        ("X", 90_000, 12.0, 0, 3, t0),
        ("X", 70_000, 8.0, 1, 2, t0),
        ("X", 70_000, 8.0, 1, 2, late),
        ("X", 80_000, None, 0, 4, t0),
        ("X", 119_999, 11.0, 1, 5, t0),
        ("X", 120_000, 9.0, 0, 6, t0),
        ("X", 30_000, 7.0, 0, 7, late),
        ("Y", 60_000, 100.0, 2, 1, t0),
        ("Y", 60_000, 101.0, 2, 0, t0),
    ]
    bars = tick_bars(spark.createDataFrame(rows, TICKS)).collect()
    got = {(r.symbol, r.bar_start.replace(tzinfo=None)): (r.ticks, r.open, r.high, r.low, r.close) for r in bars}
    minute = [dt.datetime(1970, 1, 1, 0, m) for m in range(3)]
    assert got == {
        ("X", minute[0]): (1, 7.0, 7.0, 7.0, 7.0),
        ("X", minute[1]): (4, 10.0, 12.0, 8.0, 11.0),
        ("X", minute[2]): (1, 9.0, 9.0, 9.0, 9.0),
        ("Y", minute[1]): (2, 101.0, 101.0, 100.0, 100.0),
    }


def test_channel_mix_counts_each_invoice_once(spark):
    from keelson.operators.invoices import store_channel_mix

    schema = (
        "invoice_number string, partition int, offset long, store_id string, delivery_type string, "
        "payment_method string, total_amount double"
    )
    rows = [
        ("I1", 0, 1, "S1", "TAKEAWAY", "CARD", 100.0),
        ("I1", 0, 9, "S1", "TAKEAWAY", "CARD", 100.0),
        ("I2", 0, 2, "S1", None, "CASH", 50.0),
        ("I3", 1, 3, "S1", "HOME-DELIVERY", "CARD", 50.0),
        ("I4", 0, 4, "S2", "TAKEAWAY", "CARD", None),
        ("I5", 0, 5, "S3", "TAKEAWAY", "CASH", 0.0),
    ]
    out = store_channel_mix(spark.createDataFrame(rows, schema)).collect()
    got = {(r.store_id, r.delivery_type, r.payment_method): (r.invoices, r.revenue, r.revenue_share) for r in out}
    assert got == {
        ("S1", "TAKEAWAY", "CARD"): (1, 100.0, 0.5),
        ("S1", None, "CASH"): (1, 50.0, 0.25),
        ("S1", "HOME-DELIVERY", "CARD"): (1, 50.0, 0.25),
        ("S2", "TAKEAWAY", "CARD"): (1, None, None),
        ("S3", "TAKEAWAY", "CASH"): (1, 0.0, None),
    }
