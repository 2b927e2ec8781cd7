import math

import pytest
from pyspark.sql import functions as F

from keelson.operators import backtests as bt
from keelson.plans.markets import BARS_SQL
from tests.oracle import assert_same


def _orders(spark, rows):
    return spark.createDataFrame(
        rows, "run_id long, date string, seq int, side string, ticker string, qty double, value double, percent double"
    ).withColumn("date", F.to_date("date"))


def test_settlement_rules(spark):
    bars = spark.createDataFrame(
        [("A", "2020-01-01", 10.0), ("A", "2020-01-02", 20.0), ("A", "2020-01-03", 5.0)],
        "ticker string, date string, close double",
    ).withColumn("date", F.to_date("date"))
    runs = spark.createDataFrame(
        [(1, "x", "A", None, None, 100.0, False, False, True)],
        "run_id long, strategy string, ticker string, start_date date, end_date date, cash double, "
        "allow_borrow boolean, allow_short boolean, reset_negative boolean",
    )
    orders = _orders(
        spark,
        [
            (1, "2020-01-01", 0, "buy", "A", None, None, 0.5),  # spends half the cash: 5 shares
            (1, "2020-01-01", 1, "BUY", "A", 100.0, None, None),  # would overdraw: refused
            (1, "2020-01-02", 0, "sell", "A", 10.0, None, None),  # oversell with shorting off: refused
            (1, "2020-01-02", 1, "buy", "A", 1.0, 5.0, None),  # two sizes: refused
            (1, "2020-01-04", 0, "buy", "A", 1.0, None, None),  # no bar that day: ignored
            (1, "2020-01-03", 0, "flat", "A", None, None, None),  # closes 5 shares at 5
        ],
    )
    got = {(r.date.day, r.seq): r for r in bt.settle_orders(orders, bars, runs).collect()}
    assert got[(1, 0)].status == "filled" and got[(1, 0)].trade_qty == 5.0 and got[(1, 0)].cash_after == 50.0
    assert got[(1, 1)].status == "overdraw"
    assert got[(2, 0)].status == "oversell"
    assert got[(2, 1)].status == "ambiguous_size"
    assert got[(4, 0)].status == "no_bar"
    flat = got[(3, 0)]
    assert (flat.trade_side, flat.trade_qty, flat.cash_after, flat.position_after) == ("sell", 5.0, 75.0, 0.0)


def test_an_account_goes_on_from_frame_to_frame(spark, odd):
    orders, bars, runs = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("trade_orders", "daily_bars", "backtest_runs"))
    whole = bt.settle_orders(orders, bars, runs).toPandas()
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 2)
    try:
        assert_same(bt.settle_orders(orders, bars, runs), whole)
    finally:
        spark.conf.set(name, before)


def _valuation_by_day(settled, runs, bars):
    """Day-by-day valuation written as plain loops: cash and positions after the latest
    settled row, each holding at the ticker's latest close on or before the day."""
    import bisect
    import datetime as dt

    closes = {}
    for r in bars.drop_duplicates(["ticker", "date"]).sort_values("date").itertuples():
        closes.setdefault(r.ticker, ([], []))
        closes[r.ticker][0].append(r.date)
        closes[r.ticker][1].append(r.close)
    settled = settled.assign(own=settled.status != "reset").sort_values(["date", "seq", "own"])
    out = {}
    for run in runs.itertuples():
        day, last = sorted((run.start_date, run.end_date))
        mine = settled[settled.run_id == run.run_id]
        while day <= last:
            seen = mine[mine.date <= day]
            cash = seen.cash_after.iloc[-1] if len(seen) else run.cash
            holdings = 0.0
            for ticker, rows in seen.groupby("ticker"):
                dates, prices = closes.get(ticker, ([], []))
                i = bisect.bisect_right(dates, day) - 1
                holdings += rows.position_after.iloc[-1] * (prices[i] if i >= 0 else 0.0)
            out[(run.run_id, day)] = cash + holdings
            day += dt.timedelta(days=1)
    return out


ACCOUNT = (
    "run_id long, strategy string, ticker string, start_date date, end_date date, cash double, "
    "allow_borrow boolean, allow_short boolean, reset_negative boolean, opening map<string,double>"
)


def _valued(spark, cash, orders, closes, opening=None, start="2021-03-03", end="2021-03-05"):
    import datetime as dt

    day = dt.date.fromisoformat
    bars = spark.createDataFrame([(t, day(d), c) for t, d, c in closes], "ticker string, date date, close double")
    runs = spark.createDataFrame([(1, "x", "P", day(start), day(end), cash, True, True, True, opening)], ACCOUNT)
    settled = bt.settle_orders(_orders(spark, [(1, *o) for o in orders]), bars, runs)
    values = {r.date.day: (r.cash, r.value) for r in bt.mark_to_market(settled, runs, bars).collect()}
    return settled.collect(), values


def test_a_purchase_before_the_range_is_paid_for(spark):
    orders = [("2021-03-01", 0, "buy", "P", 10.0, None, None)]
    _, values = _valued(spark, 100.0, orders, [("P", "2021-03-01", 10.0), ("P", "2021-03-04", 12.0)])
    assert values == {3: (0.0, 100.0), 4: (0.0, 120.0), 5: (0.0, 120.0)}


def test_reset_values_all_holdings_at_the_days_close(spark):
    closes = [("P", "2021-03-03", 10.0), ("P", "2021-03-04", 50.0), ("Q", "2021-03-03", 5.0), ("Q", "2021-03-04", 5.0)]
    orders = [("2021-03-03", 0, "sell", "P", 10.0, None, None), ("2021-03-04", 0, "buy", "Q", None, None, 0.5)]
    settled, values = _valued(spark, 100.0, orders, closes)
    # Short 10 P at 10 leaves 200 in cash; at 50 the account is worth 200 - 500 and is emptied.
    assert sorted((r.date.day, r.ticker, r.status, r.cash_after) for r in settled) == [
        (3, "P", "filled", 200.0), (4, "P", "reset", 0.0), (4, "Q", "empty", 0.0)
    ]
    assert values == {3: (200.0, 100.0), 4: (0.0, 0.0), 5: (0.0, 0.0)}


def test_opening_positions_are_valued_and_sold(spark):
    orders = [("2021-03-04", 0, "flat", "P", None, None, None)]
    closes = [("P", "2021-03-02", 3.0), ("P", "2021-03-04", 4.0), ("R", "2021-03-01", 1.0)]
    _, values = _valued(spark, 10.0, orders, closes, {"P": 5.0, "R": 2.0})
    assert values == {3: (10.0, 27.0), 4: (30.0, 32.0), 5: (30.0, 32.0)}


def test_mark_to_market_matches_day_by_day_valuation(spark, odd):
    runs = spark.read.parquet(f"{odd}/backtest_runs.parquet")
    bars = spark.read.parquet(f"{odd}/daily_bars.parquet")
    orders = spark.read.parquet(f"{odd}/trade_orders.parquet")
    settled = bt.settle_orders(orders, bars, runs)
    got = {(r.run_id, r.date): r.value for r in bt.mark_to_market(settled, runs, bars).collect()}
    want = _valuation_by_day(settled.toPandas(), runs.toPandas(), bars.select("ticker", "date", "close").toPandas())
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in want)


def test_calendar_curve_fills_days_and_keeps_repeated_rows(spark):
    rows = [(1, "2020-01-02", 10.0), (1, "2020-01-05", 12.0), (1, "2020-01-05", 12.0), (2, "2020-01-02", 5.0), (2, "2020-01-04", None)]
    curves = spark.createDataFrame(rows, "run_id long, date string, equity double").withColumn("date", F.to_date("date"))
    curve = bt.calendar_curve(curves)
    found = sorted((r.run_id, r.date.day, r._nulls, r.equity) for r in curve.collect())
    assert found == [
        (1, 2, 0, 10.0), (1, 3, 0, 10.0), (1, 4, 0, 10.0), (1, 5, 0, 12.0), (1, 5, 0, 12.0),
        (2, 2, 1, 5.0), (2, 3, 1, 5.0), (2, 4, 1, 5.0),
    ]
    assert "Join" not in curve._jdf.queryExecution().executedPlan().toString()
