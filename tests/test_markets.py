import pytest
from pyspark.sql import functions as F

from keelson.operators import indicators as ind
from keelson.plans import markets as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("moving_average", jobs.MOVING_AVERAGE_SQL),
    ("moving_extremes", jobs.MOVING_EXTREMES_SQL),
    ("price_at", jobs.PRICE_AT_SQL),
    ("price_window", jobs.PRICE_WINDOW_SQL),
    ("period_return", jobs.PERIOD_RETURN_SQL),
    ("period_log_return", jobs.PERIOD_LOG_RETURN_SQL),
    ("step_returns", jobs.STEP_RETURNS_SQL),
    ("step_log_returns", jobs.STEP_LOG_RETURNS_SQL),
    ("volatility", jobs.VOLATILITY_SQL),
    ("drawdown", jobs.DRAWDOWN_SQL),
    ("sharpe_ratio", jobs.SHARPE_RATIO_SQL),
    ("rsi", jobs.RSI_SQL),
    ("overnight_gap", jobs.OVERNIGHT_GAP_SQL),
    ("cumulative_gap", jobs.CUMULATIVE_GAP_SQL),
    ("yearly_change", jobs.YEARLY_CHANGE_SQL),
    ("adjust_bars", jobs.ADJUST_BARS_SQL),
    ("asof_price", jobs.ASOF_PRICE_SQL),
    ("orders_on_trading_days", jobs.ORDERS_ON_TRADING_DAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_market_jobs_match_sql(spark, sf001, odd, name, sql):
    for d in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, d), duck(d, sql), rel=1e-9, abs_=1e-9)


def four_prices(spark, prices=(100.0, 120.0, 90.0, 110.0)):
    rows = [("T", f"2020-01-0{i + 1}", p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "ticker string, date string, close double").withColumn("date", F.to_date("date"))


def test_four_price_frame(spark):
    b = four_prices(spark)
    last = b.select(
        ind.period_return(4).alias("ret"),
        ind.drawdown(4).alias("dd"),
        ind.max_drawdown(4).alias("mdd"),
        ind.rsi(4).alias("rsi"),
    ).collect()[-1]
    assert round(last.ret, 12) == 0.10
    assert round(last.dd, 12) == -0.25 or round(last.dd, 12) == -0.10
    assert round(last.dd, 12) == -0.10
    assert round(last.mdd, 12) == -0.25
    assert round(last.rsi, 9) == 40.0


def test_rising_prices_rsi_is_fifty(spark):
    b = four_prices(spark, (1.0, 2.0, 3.0, 4.0))
    assert [r.rsi for r in b.select(ind.rsi(4).alias("rsi")).collect()] == [50.0] * 4


def test_max_drawdown_matches_brute_force(spark, odd):
    got = {(r.ticker, r.date): r.mdd for r in jobs.max_drawdown(spark, odd).collect()}
    bars = duck(odd, jobs.BARS_SQL).sort_values(["ticker", "date"])
    for t, g in bars.groupby("ticker"):
        closes = list(g["close"])
        for i, d in enumerate(g["date"]):
            key = (t, d.date())
            if i < 19:
                assert got[key] is None
                continue
            window = closes[i - 19 : i + 1]
            peak, worst = window[0], 0.0
            for p in window:
                peak = max(peak, p)
                worst = min(worst, p / peak - 1)
            assert abs(got[key] - worst) < 1e-12
            assert got[key] <= 0


def test_no_look_ahead(spark, sf001):
    full = jobs.indicator_panel(spark, sf001)
    cut = ind.indicator_panel(spark.read.parquet(f"{sf001}/daily_bars.parquet").where(F.col("date") <= "2017-06-30"))
    a = {(r.ticker, r.date): r for r in full.where(F.col("date") <= "2017-06-30").collect()}
    b = {(r.ticker, r.date): r for r in cut.collect()}
    assert a.keys() == b.keys()
    for k, r in b.items():
        assert r == a[k]


def test_pair_correlation_brute_force(spark, odd):
    import math

    got = {(r.ticker_a, r.ticker_b, r.date): r.corr for r in jobs.pair_correlation(spark, odd).collect()}
    bars = duck(odd, jobs.BARS_SQL)
    tickers = sorted(bars["ticker"].unique())
    series = {t: dict(zip(g["date"], g["close"])) for t, g in bars.groupby("ticker")}
    n = 20
    count = 0
    for a, b in zip(tickers, tickers[1:]):
        dates = sorted(set(series[a]) & set(series[b]))
        for i, d in enumerate(dates):
            key = (a, b, d.date())
            count += 1
            if i < n - 1:
                assert got[key] is None
                continue
            ra, rb = [], []
            for j in range(i - n + 2, i + 1):
                qa = series[a][dates[j]] / series[a][dates[j - 1]] if series[a][dates[j - 1]] else None
                qb = series[b][dates[j]] / series[b][dates[j - 1]] if series[b][dates[j - 1]] else None
                ra.append(math.log(qa) if qa and qa > 0 else None)
                rb.append(math.log(qb) if qb and qb > 0 else None)
            if None in ra or None in rb or max(ra) == min(ra) or max(rb) == min(rb):
                assert got[key] is None
                continue
            ma, mb = sum(ra) / len(ra), sum(rb) / len(rb)
            cov = sum((x - ma) * (y - mb) for x, y in zip(ra, rb))
            va = sum((x - ma) ** 2 for x in ra)
            vb = sum((y - mb) ** 2 for y in rb)
            assert abs(got[key] - cov / math.sqrt(va * vb)) < 1e-9
    assert count == len(got)


def test_consecutive_pairs_across_partitions(spark):
    from keelson.operators.records import consecutive_pairs

    names = [f"T{i:04d}" for i in range(0, 500, 3)]
    df = spark.createDataFrame([(n,) for n in names] + [(names[5],), (None,)], "ticker string").repartition(7)
    got = sorted((r.a, r.b) for r in consecutive_pairs(df, "ticker", "a", "b").collect())
    assert got == list(zip(names, names[1:]))


@pytest.mark.parametrize("job", ["moving_average", "indicator_panel"])
def test_price_jobs_shuffle_once(spark, odd, job):
    plan = getattr(jobs, job)(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") == 1
