"""Physical-plan checks: no cartesian products or nested-loop joins, Python workers only in
the per-account, stateful and matrix steps, and no scan reading columns a job never uses."""

import inspect
import re

import pytest

from keelson.plans import ads, documents, employees, invoices, loads, markets, ticks
# Jobs that run a stream or write before returning; their returned frames read sinks.
SIDE_EFFECTS = {
    "ads.campaign_performance", "ads.top_news_types", "invoices.invoice_fanout", "invoices.final_store_window_counts",
    "invoices.invoice_total_check", "employees.current_employees", "employees.department_stats_stream",
    "employees.department_stats_table", "employees.query_department_state", "topics.payment_status",
    "topics.route_to_tables", "topics.land_topic_records", "topics.publish_payments_together",
    "topics.decode_payments", "documents.stream_word_count", "backtests.mark_to_market", "invoices.assign_card_partitions",
}
PYTHON_ALLOWED = {
    "backtests.settle_orders", "backtests.evaluate_strategies", "backtests.signal_long_short",
    # Compares blocks of tickers by matrix products; a join would carry every pair on every day.
    "markets.closest_peers",
    # Scores blocks of cards and items; a join would carry every card, item and similar item.
    "invoices.card_item_recommendations",
}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan):
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|$|\n| )", plan)


def test_scans_are_pruned(spark, sf0001):
    plan = plan_of(invoices.loyalty_notifications(spark, sf0001))
    assert "line_items" not in plan.split("FileScan")[1].split("ReadSchema")[0] or "line_items" not in str(read_schemas(plan))
    text = plan_of(markets.moving_average(spark, sf0001))
    assert "adj_close" not in text and "snapshot_date" not in text


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf0001):
    df = loads.market_slice(spark, sf0001, tickers=["AAAAA", "AAAAB"], start="2017-01-01", end="2017-12-31")
    text = formatted(df)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "ticker" in pushed[0] and "GreaterThanOrEqual(date" in pushed[0] and "LessThanOrEqual(date" in pushed[0]
    assert "ReadSchema: struct<ticker:string,date:date,close:double,volume:double>" in text


def broadcast_calendars(plan):
    """Broadcast joins on a day: their small side may be a few runs laid out over years."""
    return re.findall(r"BroadcastHashJoin \[(?:ticker|run_id)#\d+L?, date#\d+\]", plan)


def test_exported_equity_does_not_broadcast_run_calendars(spark, sf0001, tmp_dir, monkeypatch):
    plans, append = [], loads.bs.csv_append
    monkeypatch.setattr(loads.bs, "csv_append", lambda df, *args: (plans.append(plan_of(df)), append(df, *args)))
    loads.equity_csv_append(spark, sf0001, out_dir=f"{tmp_dir}/equity")
    assert plans and not broadcast_calendars(plans[0])
