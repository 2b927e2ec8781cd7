"""Whole-history and long-frame indicators, correlations of chosen and of all pairs."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators import correlations
from keelson.operators import indicators as ind
from keelson.plans import markets as jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["history_indicators", "closest_peers", "traded_pair_correlation"])
def test_market_jobs_match_sql(spark, sf001, odd, name):
    for d in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, d), duck(d, getattr(jobs, f"{name.upper()}_SQL")))


def bars(spark, closes):
    day = datetime.date(2020, 1, 1)
    rows = [(t, day + datetime.timedelta(k), float(c)) for t, found in closes.items() for k, c in enumerate(found) if c is not None]
    return spark.createDataFrame(rows, "ticker string, date date, close double").repartition(3)


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_long_drawdowns_match_brute_force(spark, n):
    rng = random.Random(n)
    closes = {t: [rng.choice([0, 5, 10, 11, 12, 30]) if t == "z" else 20 + rng.gauss(0, 3) for _ in range(1200)] for t in ("x", "z")}
    found = ind.with_max_drawdown(bars(spark, closes), n, "mdd").orderBy("date").collect()
    for t, prices in closes.items():
        got = [r.mdd for r in found if r.ticker == t]
        for k in range(0, 1200, 1 if n < 10 else 37):
            worst, peak = 0.0, 0.0
            for p in prices[max(k - n + 1, 0) : k + 1]:
                peak = max(peak, p)
                worst = min(worst, p / peak - 1 if peak else 0.0)
            assert got[k] == (pytest.approx(worst) if k >= n - 1 else None)


def test_peers_in_many_blocks_match_one_block(spark):
    rng = random.Random(3)
    closes = {f"t{k}": [None if rng.random() < 0.1 else 50 + rng.gauss(0, 1) for _ in range(60)] for k in range(30)}
    closes |= {"flat": [7] * 60, "grows": [2.0**k for k in range(60)], "copy": closes["t3"], "short": [3, 4], "bad": [-1, 0, 5] * 20}
    df = bars(spark, closes)
    one, many = (correlations.closest_peers(df, 4, 20, block=b) for b in (512, 6))
    assert_same(many, one.toPandas())
    best = {r.ticker: (r.peer, r["corr"]) for r in one.where("position = 1").collect()}
    assert best["t3"] == ("copy", 1.0) and best["copy"] == ("t3", 1.0)
    assert not {"flat", "grows", "short"} & {x for r in one.collect() for x in (r.ticker, r.peer)}
    assert one.groupBy("ticker").count().where(F.col("count") > 4).count() == 0
    assert correlations.closest_peers(df.where("ticker = 'none'")).count() == 0
