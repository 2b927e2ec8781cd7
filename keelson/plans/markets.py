"""Price-series jobs over the vendor bars table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import correlations
from keelson.operators import indicators as ind
from keelson.runtime import read_table


def _bars(spark, tables_dir):
    return ind.series(read_table(spark, tables_dir, "daily_bars"))


# Distinct bars (copies share ticker and date) and the per-ticker date ordering.
BARS_SQL = "SELECT DISTINCT ON (ticker, date) * FROM daily_bars"
W = "(PARTITION BY ticker ORDER BY date)"


def _frame(n):
    return f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def moving_average(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Mean of the last n closes per ticker and date."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.moving_average(n).alias("ma"))


MOVING_AVERAGE_SQL = f"""
SELECT ticker, date, CASE WHEN row_number() OVER {W} >= 10 THEN avg(close) OVER {_frame(10)} END AS ma FROM ({BARS_SQL})
"""


def moving_extremes(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Highest and lowest close of the last n bars."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.moving_high(n).alias("high_n"), ind.moving_low(n).alias("low_n"))


MOVING_EXTREMES_SQL = f"""
SELECT ticker, date,
       CASE WHEN row_number() OVER {W} >= 20 THEN max(close) OVER {_frame(20)} END AS high_n,
       CASE WHEN row_number() OVER {W} >= 20 THEN min(close) OVER {_frame(20)} END AS low_n
FROM ({BARS_SQL})
"""


def price_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's close, the close four bars back, the first close and the third close."""
    return _bars(spark, tables_dir).select(
        "ticker",
        "date",
        ind.price_at(-1).alias("p_today"),
        ind.price_at(-5).alias("p_back4"),
        ind.price_at(0).alias("p_first"),
        ind.price_at(2).alias("p_third"),
    )


PRICE_AT_SQL = f"""
SELECT ticker, date, close AS p_today, lag(close, 4) OVER {W} AS p_back4,
       first_value(close) OVER {W} AS p_first,
       CASE WHEN row_number() OVER {W} >= 3 THEN nth_value(close, 3) OVER {W} ELSE close END AS p_third
FROM ({BARS_SQL})
"""


def price_window(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The last n closes, oldest first."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.price_window(n).alias("prices"))


PRICE_WINDOW_SQL = f"""
SELECT ticker, date, CASE WHEN row_number() OVER {W} >= 5 THEN list(close) OVER {_frame(5)} END AS prices FROM ({BARS_SQL})
"""


def period_return(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Simple return over the last n bars."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.period_return(n).alias("ret"))


PERIOD_RETURN_SQL = f"""
SELECT ticker, date, CASE WHEN row_number() OVER {W} >= 20 THEN close / first_value(close) OVER {_frame(20)} - 1 END AS ret
FROM ({BARS_SQL})
"""


def period_log_return(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Log return over the last n bars."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.period_log_return(n).alias("log_ret"))


PERIOD_LOG_RETURN_SQL = f"""
WITH r AS (SELECT ticker, date, row_number() OVER {W} AS k, close / first_value(close) OVER {_frame(20)} AS q FROM ({BARS_SQL}))
SELECT ticker, date, CASE WHEN k >= 20 AND q > 0 THEN ln(q) END AS log_ret FROM r
"""


def step_returns(spark: SparkSession, tables_dir: str, step: int = 1) -> DataFrame:
    """Return from each bar to the bar ``step`` bars later; each ticker's first bars omitted."""
    b = _bars(spark, tables_dir)
    return b.select("ticker", "date", ind.bar_number().alias("_k"), ind.step_return(step).alias("r")).where(
        F.col("_k") > step
    ).drop("_k")


STEP_RETURNS_SQL = f"""
SELECT ticker, date, r FROM (
  SELECT ticker, date, row_number() OVER {W} AS k, close / lag(close, 1) OVER {W} - 1 AS r FROM ({BARS_SQL})) WHERE k > 1
"""


def step_log_returns(spark: SparkSession, tables_dir: str, step: int = 1) -> DataFrame:
    """Log return from each bar to the bar ``step`` bars later; first bars omitted."""
    b = _bars(spark, tables_dir)
    return b.select("ticker", "date", ind.bar_number().alias("_k"), ind.step_log_return(step).alias("lr")).where(
        F.col("_k") > step
    ).drop("_k")


STEP_LOG_RETURNS_SQL = f"""
SELECT ticker, date, CASE WHEN q > 0 THEN ln(q) END AS lr FROM (
  SELECT ticker, date, row_number() OVER {W} AS k, close / lag(close, 1) OVER {W} AS q FROM ({BARS_SQL})) WHERE k > 1
"""


def volatility(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Annualized volatility of one-bar log returns over the last n bars."""
    b = ind.with_log_returns(_bars(spark, tables_dir))
    return b.select("ticker", "date", ind.volatility(n).alias("vol"))


LOG_RETURNS_SQL = f"""
SELECT *, row_number() OVER {W} AS k,
       CASE WHEN close / lag(close) OVER {W} > 0 THEN ln(close / lag(close) OVER {W}) END AS lr
FROM ({BARS_SQL})
"""

VOLATILITY_SQL = f"""
SELECT ticker, date,
       CASE WHEN k >= 20 AND count(lr) OVER {_frame(19)} = 19 THEN sqrt(250) * stddev_pop(lr) OVER {_frame(19)} END AS vol
FROM ({LOG_RETURNS_SQL})
"""


def drawdown(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Drawdown of the last n bars from the frame's first close."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.drawdown(n).alias("dd"))


DRAWDOWN_SQL = f"""
SELECT ticker, date, CASE WHEN row_number() OVER {W} >= 20 THEN
   least(0.0, min(close) OVER {_frame(20)} / first_value(close) OVER {_frame(20)} - 1) END AS dd
FROM ({BARS_SQL})
"""


def max_drawdown(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Worst fall from a running peak within the last n bars."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.max_drawdown(n).alias("mdd"))


def sharpe_ratio(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Annualized n-bar return over annualized volatility."""
    b = ind.with_log_returns(_bars(spark, tables_dir))
    return b.select("ticker", "date", ind.sharpe(ind.period_return(n), ind.volatility(n), n).alias("sharpe"))


SHARPE_RATIO_SQL = f"""
WITH v AS (
  SELECT ticker, date,
         CASE WHEN k >= 20 THEN close / first_value(close) OVER {_frame(20)} - 1 END AS ret,
         CASE WHEN k >= 20 AND count(lr) OVER {_frame(19)} = 19 THEN sqrt(250) * stddev_pop(lr) OVER {_frame(19)} END AS vol
  FROM ({LOG_RETURNS_SQL})),
s AS (SELECT *, pow(1 + ret, 250.0 / 20) - 1 AS num FROM v)
SELECT ticker, date, CASE WHEN num IS NULL THEN NULL WHEN num = 0 THEN 0.0 WHEN vol = 0 THEN NULL ELSE num / vol END AS sharpe
FROM s
"""


def rsi(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Relative strength index over the last n bars."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.rsi(n).alias("rsi"))


RSI_SQL = f"""
WITH d AS (SELECT ticker, date, row_number() OVER {W} AS k, close - lag(close) OVER {W} AS d FROM ({BARS_SQL})),
g AS (SELECT ticker, date, k, avg(CASE WHEN d > 0 THEN d END) OVER {_frame(13)} AS g,
             avg(CASE WHEN d < 0 THEN -d END) OVER {_frame(13)} AS l FROM d)
SELECT ticker, date, CASE WHEN k >= 14 AND g IS NOT NULL AND l IS NOT NULL THEN 100 - 100 / (1 + g / l) ELSE 50.0 END AS rsi FROM g
"""


def overnight_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open over the previous bar's close minus one."""
    return _bars(spark, tables_dir).select("ticker", "date", ind.overnight_gap().alias("gap"))


OVERNIGHT_GAP_SQL = f"""
SELECT ticker, date, coalesce(open / lag(close) OVER {W} - 1, 0.0) AS gap FROM ({BARS_SQL})
"""


def cumulative_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor report's gap measure and its running sum."""
    return ind.with_gap_ratio(read_table(spark, tables_dir, "daily_bars"))


CUMULATIVE_GAP_SQL = f"""
WITH g AS (SELECT ticker, date, coalesce((open - lag(close) OVER {W}) / (close - 1), 0.0) AS gap2 FROM ({BARS_SQL}))
SELECT ticker, date, gap2, sum(gap2) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS cum_gap2 FROM g
"""


def yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last close per calendar year and its yearly change, newest four years."""
    return ind.yearly_change(read_table(spark, tables_dir, "daily_bars"))


YEARLY_CHANGE_SQL = f"""
WITH y AS (SELECT ticker, CAST(year(date) AS INTEGER) AS year, arg_max(close, date) AS last_close FROM ({BARS_SQL}) GROUP BY ALL),
c AS (SELECT *, last_close / lag(last_close) OVER (PARTITION BY ticker ORDER BY year) - 1 AS change,
             row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS rk FROM y)
SELECT ticker, year, last_close, change FROM c WHERE rk <= 4
"""


def indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common indicators side by side per ticker and date."""
    return ind.indicator_panel(read_table(spark, tables_dir, "daily_bars"))


def pair_correlation(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Rolling correlation of log returns for neighbouring tickers."""
    return correlations.pair_correlation(read_table(spark, tables_dir, "daily_bars"), n)


def adjust_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split- and dividend-adjusted complete bars."""
    return ind.adjust_bars(read_table(spark, tables_dir, "daily_bars"))


ADJUST_BARS_SQL = f"""
SELECT * FROM (
  SELECT ticker, date, open * (adj_close / close) AS open, high * (adj_close / close) AS high,
         low * (adj_close / close) AS low, adj_close AS close, volume FROM ({BARS_SQL}))
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""


def asof_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade order, the latest close of its ticker on or before the order date."""
    orders = read_table(spark, tables_dir, "trade_orders").select("run_id", "date", "seq", "ticker")
    out = ind.asof_price(orders, read_table(spark, tables_dir, "daily_bars"))
    return out.select("run_id", "date", "seq", "ticker", "bar_date", "price")


ASOF_PRICE_SQL = f"""
SELECT o.run_id, o.date, o.seq, o.ticker, b.date AS bar_date, b.close AS price
FROM trade_orders o ASOF LEFT JOIN ({BARS_SQL}) b ON o.ticker = b.ticker AND o.date >= b.date
"""


def orders_on_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed on a day when their ticker has a bar."""
    orders = read_table(spark, tables_dir, "trade_orders")
    kept = ind.on_trading_days(orders, read_table(spark, tables_dir, "daily_bars"))
    return kept.select(*orders.columns)


ORDERS_ON_TRADING_DAYS_SQL = """
SELECT * FROM trade_orders o WHERE EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = o.ticker AND b.date = o.date)
"""


def bar_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker data quality of the vendor bars."""
    return ind.bar_quality(read_table(spark, tables_dir, "daily_bars"))


BAR_QUALITY_SQL = f"""
WITH b AS ({BARS_SQL}),
c AS (SELECT *, CASE WHEN close = lag(close) OVER {W} THEN 0 ELSE 1 END AS changed FROM b),
f AS (SELECT *, sum(changed) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM c),
l AS (SELECT ticker, max(n) AS longest_flat_run FROM (SELECT ticker, run, count(*) AS n FROM f GROUP BY ALL) GROUP BY ticker),
p AS (SELECT ticker, count(*) AS bars,
             count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR adj_close IS NULL OR volume IS NULL)
               AS incomplete_bars, min(date) AS first_date, max(date) AS last_date FROM b GROUP BY ticker),
r AS (SELECT ticker, count(*) AS rows FROM daily_bars GROUP BY ticker)
SELECT p.ticker, r.rows, p.bars, r.rows - p.bars AS copies, p.incomplete_bars, l.longest_flat_run, p.first_date, p.last_date
FROM p JOIN r USING (ticker) JOIN l USING (ticker)
"""


def history_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, risk and price range of every ticker over its whole history up to each date."""
    return ind.history_indicators(read_table(spark, tables_dir, "daily_bars"))


HISTORY_INDICATORS_SQL = f"""
WITH b AS (SELECT ticker, date, close, row_number() OVER w AS n, first_value(close) OVER w AS f, avg(close) OVER w AS mean,
                  max(close) OVER w AS high, min(close) OVER w AS low, close - lag(close) OVER w AS d,
                  CASE WHEN close / lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS lr
           FROM ({BARS_SQL}) WINDOW w AS {W}),
c AS (SELECT *, close / f - 1 AS r, least(0, low / f - 1) AS dd, min(close / high - 1) OVER w AS mdd,
             CASE WHEN n < 2 OR count(lr) OVER w < n - 1 THEN NULL WHEN min(lr) OVER w = max(lr) OVER w THEN 0
                  ELSE sqrt(250) * stddev_pop(lr) OVER w END AS vol,
             avg(CASE WHEN d > 0 THEN d END) OVER w / avg(CASE WHEN d < 0 THEN -d END) OVER w AS gl
      FROM b WINDOW w AS {W})
SELECT ticker, date, n AS bars, r AS ret, CASE WHEN close / f > 0 THEN ln(close / f) END AS log_ret, mean, high, low, vol, dd,
       least(0, mdd) AS mdd, CASE WHEN pow(1 + r, 250.0 / n) - 1 = 0 THEN 0 WHEN vol <> 0 THEN (pow(1 + r, 250.0 / n) - 1) / vol END AS sharpe,
       coalesce(100 - 100 / (1 + gl), 50) AS rsi
FROM c
"""


def closest_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ticker the five others whose daily returns move most closely with its own."""
    return correlations.closest_peers(read_table(spark, tables_dir, "daily_bars"))


def _closest_peers_sql(most=5, least_days=250):
    return f"""
WITH r AS (SELECT * FROM (SELECT ticker, date, CASE WHEN close > 0 AND lag(close) OVER {W} > 0 THEN ln(close / lag(close) OVER {W}) END AS r
                          FROM ({BARS_SQL})) WHERE r IS NOT NULL),
p AS (SELECT a.ticker, b.ticker AS peer, round(corr(a.r, b.r), 9) AS corr, count(*) AS days
      FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL
      HAVING count(*) >= {least_days} AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, CAST(row_number() OVER w AS INTEGER) AS position, peer, corr, days FROM p
WINDOW w AS (PARTITION BY ticker ORDER BY corr DESC, peer) QUALIFY row_number() OVER w <= {most}
"""


CLOSEST_PEERS_SQL = _closest_peers_sql()


def traded_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the tickers that accounts trade together, in returns and in prices."""
    return correlations.traded_pair_correlation(
        read_table(spark, tables_dir, "trade_orders"), read_table(spark, tables_dir, "daily_bars")
    )


TRADED_PAIR_CORRELATION_SQL = f"""
WITH t AS (SELECT DISTINCT run_id, ticker FROM trade_orders),
p AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS runs
      FROM t a JOIN t b ON a.run_id = b.run_id AND a.ticker < b.ticker GROUP BY ALL),
c AS (SELECT ticker_a, ticker_b, a.close AS pa, b.close AS pb, a.close / lag(a.close) OVER w AS ga, b.close / lag(b.close) OVER w AS gb,
             row_number() OVER w AS k
      FROM p JOIN ({BARS_SQL}) a ON a.ticker = ticker_a JOIN ({BARS_SQL}) b ON b.ticker = ticker_b AND a.date = b.date
      WINDOW w AS (PARTITION BY ticker_a, ticker_b ORDER BY a.date)),
s AS (SELECT *, CASE WHEN ga > 0 THEN ln(ga) END AS ra, CASE WHEN gb > 0 THEN ln(gb) END AS rb FROM c),
g AS (SELECT ticker_a, ticker_b, count(*) AS days,
             CASE WHEN count(*) FILTER (k > 1 AND (ra IS NULL OR rb IS NULL)) = 0 AND min(ra) < max(ra) AND min(rb) < max(rb)
                  THEN corr(ra, rb) END AS return_corr,
             CASE WHEN min(pa) < max(pa) AND min(pb) < max(pb) THEN corr(pa, pb) END AS price_corr
      FROM s GROUP BY ALL)
SELECT p.ticker_a, p.ticker_b, runs, coalesce(days, 0) AS days, return_corr, price_corr FROM p LEFT JOIN g USING (ticker_a, ticker_b)
"""
