"""How closely the prices of two tickers move together: rolling, for chosen pairs, and the
closest peers among all tickers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.indicators import series
from keelson.operators.records import consecutive_pairs

#: Tickers that are compared with as many others by one task.
BLOCK = 512


def common_dates(pairs: DataFrame, bars: DataFrame) -> DataFrame:
    """Closes (``pa``, ``pb``) of each pair (``ticker_a``, ``ticker_b``) on the dates when both have a
    bar, and their log returns (``ra``, ``rb``) since the common date before. ``k`` counts the dates."""
    a = bars.select(F.col("ticker").alias("ticker_a"), "date", F.col("close").alias("pa"))
    b = bars.select(F.col("ticker").alias("ticker_b"), "date", F.col("close").alias("pb"))
    w = Window.partitionBy("ticker_a", "ticker_b").orderBy("date")

    def log_return(price: str) -> Column:
        ratio = F.try_divide(F.col(price), F.lag(price).over(w))
        return F.when(ratio > 0, F.log(ratio))

    both = pairs.join(a, "ticker_a").join(b, ["ticker_b", "date"])
    return both.withColumns({"ra": log_return("pa"), "rb": log_return("pb"), "k": F.row_number().over(w)})


def _pearson(a: str, b: str, over=lambda c: c) -> Column:
    """Pearson correlation; null if either column is constant."""
    low_a, high_a, low_b, high_b = (over(f(c)) for c in (a, b) for f in (F.min, F.max))
    value = F.try_divide(over(F.covar_pop(a, b)), over(F.stddev_pop(a)) * over(F.stddev_pop(b)))
    return F.when((low_a < high_a) & (low_b < high_b), value)


def pair_correlation(bars: DataFrame, n: int = 20) -> DataFrame:
    """Rolling Pearson correlation of log returns for each ticker and the next ticker in
    name order, over their common dates. Null while the frame is short, when a return is
    undefined, or when either return series is constant within the frame."""
    b = series(bars).select("ticker", "date", "close")
    common = common_dates(consecutive_pairs(b, "ticker", "ticker_a", "ticker_b"), b)
    frame = Window.partitionBy("ticker_a", "ticker_b").orderBy("date").rowsBetween(-(n - 2), 0)
    known = F.count(F.when(F.col("ra").isNotNull() & F.col("rb").isNotNull(), 1)).over(frame)
    corr = _pearson("ra", "rb", lambda c: c.over(frame))
    return common.select("ticker_a", "ticker_b", "date", F.when((F.col("k") >= n) & (known == n - 1), corr).alias("corr"))


def traded_pair_correlation(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """Correlation of returns and of closes, over their whole common history, for every two tickers
    that some run orders, with the number of such runs."""
    traded = orders.select("run_id", "ticker").distinct()
    others = traded.select("run_id", F.col("ticker").alias("ticker_b"))
    pairs = traded.withColumnRenamed("ticker", "ticker_a").join(others, "run_id").where(F.col("ticker_a") < F.col("ticker_b"))
    pairs = pairs.groupBy("ticker_a", "ticker_b").agg(F.count("*").alias("runs"))
    b = series(bars).select("ticker", "date", "close")
    complete = F.count_if((F.col("k") > 1) & (F.col("ra").isNull() | F.col("rb").isNull())) == 0
    found = common_dates(pairs.select("ticker_a", "ticker_b"), b).groupBy("ticker_a", "ticker_b").agg(
        F.count("*").alias("days"), F.when(complete, _pearson("ra", "rb")).alias("return_corr"), _pearson("pa", "pb").alias("price_corr")
    )
    return pairs.join(found, ["ticker_a", "ticker_b"], "left").select(
        "ticker_a", "ticker_b", "runs", F.coalesce("days", F.lit(0)).alias("days"), "return_corr", "price_corr"
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Each ticker's log returns since its bar before, where both closes are positive."""
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    usable = (F.col("close") > 0) & (before > 0)
    found = series(bars).select("ticker", "date", F.when(usable, F.log(F.col("close") / before)).alias("ret"))
    return found.where(F.col("ret").isNotNull())


class PeerSearch:
    """Correlates two blocks of tickers by matrix products over all ``days`` and keeps each ticker's best."""

    SCHEMA = "ticker string, peer string, corr double, days bigint"

    def __init__(self, days: int, most: int, least_days: int):
        self.days, self.most, self.least_days = days, most, least_days

    def _matrix(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Returns (zero where missing) and marks of the days that have one, a row for each ticker."""
        values, there = np.zeros((len(rows), self.days)), np.zeros((len(rows), self.days))
        for k, (days, returns) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
            values[k, days], there[k, days] = returns, 1.0
        return values, there

    def compare(self, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker", ignore_index=True)
        one, two = (rows[rows["block"] == b].reset_index(drop=True) for b in key)
        (x, in_x), (y, in_y) = self._matrix(one), self._matrix(two)
        n = in_x @ in_y.T
        # Sums over the shared days only: a missing day is zero on one side.
        sum_x, sum_y, square_x, square_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
        with np.errstate(divide="ignore", invalid="ignore"):
            spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
            corr = np.round((x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), 9)
        usable = n >= self.least_days
        # Rounding hides whether a series is constant, so near-constant ones are looked at themselves.
        for i, j in np.argwhere(usable & ((spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y))):
            shared = (in_x[i] * in_y[j]).astype(bool)
            usable[i, j] = np.ptp(x[i, shared]) > 0 and np.ptp(y[j, shared]) > 0
        if key[0] == key[1]:
            np.fill_diagonal(usable, False)
        corr = np.where(usable, np.clip(corr, -1.0, 1.0), -np.inf)
        found = [self._best(one["ticker"], two["ticker"], corr, n)]
        if key[0] != key[1]:
            found.append(self._best(two["ticker"], one["ticker"], corr.T, n.T))
        return pd.concat(found)

    def _best(self, tickers: pd.Series, peers: pd.Series, corr: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        # Peers are in name order, which a stable sort keeps among ties.
        best = np.argsort(-corr, axis=1, kind="stable")[:, : self.most]
        row = np.repeat(np.arange(len(tickers)), best.shape[1])
        best = best.ravel()
        good = np.isfinite(corr[row, best])
        row, best = row[good], best[good]
        return pd.DataFrame({
            "ticker": tickers.to_numpy()[row], "peer": peers.to_numpy()[best], "corr": corr[row, best], "days": n[row, best].astype(np.int64)
        })


def closest_peers(bars: DataFrame, most: int = 5, least_days: int = 250, block: int = BLOCK) -> DataFrame:
    """For every ticker the ``most`` others whose daily returns correlate highest with its own over
    at least ``least_days`` shared dates.

    Every pair competes. Tickers are dealt into blocks, and a task compares two blocks at once, so
    a ticker's returns travel once per block instead of once per other ticker."""
    returns = daily_returns(bars)
    first, last = returns.agg(F.min("date"), F.max("date")).first()
    number = F.datediff("date", F.lit(first).cast("date"))
    span = (last - first).days + 1 if first else 0
    each = returns.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(number.alias("day"), "ret"))).alias("r"))
    each = each.select("ticker", F.col("r.day").alias("days"), F.col("r.ret").alias("returns"))
    blocks = -(-each.count() // block)
    own = F.pmod(F.xxhash64("ticker"), F.lit(max(blocks, 1))).cast("int")
    dealt = each.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))))
    paired = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    search = PeerSearch(span, most, least_days)
    found = paired.applyInPandas(lambda key, rows: search.compare(key, rows), PeerSearch.SCHEMA)
    position = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("corr"), "peer"))
    return found.select("ticker", position.alias("position"), "peer", "corr", "days").where(F.col("position") <= most)
