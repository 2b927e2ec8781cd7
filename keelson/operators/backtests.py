"""Trading signals and portfolio accounting for many back-test runs at once.

Signals are window columns over the bar series (computed on the whole history, so a run
sees indicator values from before its start). Runs are joined to their trading days by
expanding each run into its calendar range and equi-joining on (ticker, date): the work is
bounded by the output, never by runs x bars of a ticker. Order settlement depends on every
earlier order of its account, so each account is folded order by order, many in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.text import fixed_decimals, format_fields
from keelson.operators import indicators as ind
from keelson.operators.records import global_index

FAST, SLOW, TREND = 10, 25, 200
STAKE_MARGIN = 0.1
STOP_EQUITY = 1.0
STRATEGIES = ("buy_and_hold", "crossover", "support", "long_short")


def signals(bars: DataFrame, fast: int = FAST, slow: int = SLOW, trend: int = TREND) -> DataFrame:
    """Per ticker and date: close, crossover position, long-short side, and support
    enter/exit flags, all from one per-ticker ordering of the distinct bars."""
    b = ind.series(bars).select("ticker", "date", "close")
    above = F.coalesce(ind.exact_above(fast, slow), F.lit(False))
    below = F.coalesce(ind.exact_below(fast, slow), F.lit(False))
    over_trend = F.coalesce(ind.price_vs_average(trend, True), F.lit(False))
    under_trend = F.coalesce(ind.price_vs_average(trend, False), F.lit(False))
    return b.select(
        "ticker",
        "date",
        "close",
        above.cast("int").alias("crossover"),
        F.when(above, 1).otherwise(-1).alias("long_short"),
        F.when(above & over_trend, 1).when(below & under_trend, 0).alias("support_signal"),
    )


def signal_crossover(bars: DataFrame) -> DataFrame:
    return signals(bars).select("ticker", "date", F.col("crossover").alias("position"))


def signal_with_support(bars: DataFrame) -> DataFrame:
    """1 after the latest enter, 0 after the latest exit, 0 before any signal."""
    s = signals(bars)
    carried = F.last("support_signal", ignorenulls=True).over(ind.frame(None))
    return s.select("ticker", "date", F.coalesce(carried, F.lit(0)).cast("int").alias("position"))


def run_ranges(runs: DataFrame) -> DataFrame:
    """Runs with their date range put in order."""
    return runs.withColumns(
        {
            "range_start": F.least("start_date", "end_date"),
            "range_end": F.greatest("start_date", "end_date"),
            "swapped": F.col("start_date") > F.col("end_date"),
        }
    )


def run_days(runs: DataFrame, daily: DataFrame) -> DataFrame:
    """Each run joined to the rows of ``daily`` (keyed by ticker, date) inside its range.

    Spark takes the calendar to be as small as the table of runs, which has hundreds of times
    fewer rows, so the join is asked to sort both sides instead of broadcasting one."""
    cal = run_ranges(runs).withColumn("date", F.explode(F.sequence("range_start", "range_end")))
    return cal.hint("merge").join(daily, ["ticker", "date"])


def resolve_run_dates(runs: DataFrame, bars: DataFrame) -> DataFrame:
    days = run_days(runs.select("run_id", "ticker", "start_date", "end_date"), bars.select("ticker", "date").distinct())
    counts = days.groupBy("run_id").agg(F.count(F.lit(1)).alias("trading_days"))
    return (
        run_ranges(runs)
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            "range_start",
            "range_end",
            "swapped",
            F.datediff("range_end", "range_start").alias("calendar_days"),
            F.coalesce(F.col("trading_days"), F.lit(0)).cast("bigint").alias("trading_days"),
        )
    )


def buy_and_hold(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """All cash in the run's ticker at the first trading day's close."""
    days = run_days(runs.select("run_id", "ticker", "start_date", "end_date", "cash"), ind.series(bars).select("ticker", "date", "close"))
    w = Window.partitionBy("run_id").orderBy("date")
    first_close = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("run_id", "date", (F.col("cash") * F.try_divide(F.col("close"), first_close)).alias("equity"))


def run_positions(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Each run's trading days with the close and the position its strategy holds."""
    sig = signals(bars)
    r = runs.where(F.col("strategy").isin(*STRATEGIES)).select("run_id", "strategy", "ticker", "start_date", "end_date", "cash")
    days = run_days(r, sig)
    w = Window.partitionBy("run_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    support = F.coalesce(F.last("support_signal", ignorenulls=True).over(w), F.lit(0))
    position = (
        F.when(F.col("strategy") == "buy_and_hold", 1)
        .when(F.col("strategy") == "crossover", F.col("crossover"))
        .when(F.col("strategy") == "support", support)
        .otherwise(F.col("long_short"))
    )
    return days.select("run_id", "strategy", "date", "close", "cash", position.cast("int").alias("position"))


def evaluate_strategies(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Equity curve of every run, as running products over its trading days.

    A strategy's stake grows by one plus position times return each day. Long-short runs keep
    a small margin out of the stake. The first day at which equity is at most the strategy's
    stopping level (zero, or one for long-short) fixes it for all later days; negative equity
    becomes zero."""
    days = run_positions(runs, bars)
    w = Window.partitionBy("run_id").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag("position").over(w)
    growth = 1 + before * (F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    days = days.withColumns({"growth": F.coalesce(growth, F.lit(1.0)), "opens": before.isNull()})
    split = F.col("strategy") == "long_short"
    margin, stop = F.when(split, STAKE_MARGIN).otherwise(0.0), F.when(split, STOP_EQUITY).otherwise(0.0)
    days = days.withColumn("grown", margin + (F.col("cash") - margin) * F.product("growth").over(so_far))
    stopped = F.min(F.when(F.col("grown") <= stop, F.struct("date", "grown"))).over(so_far)
    equity = F.greatest(F.coalesce(stopped["grown"], F.col("grown")), F.lit(0.0))
    return days.select(
        "run_id", "strategy", "date", "position", F.when(F.col("opens"), F.col("cash")).otherwise(equity).alias("equity")
    )


def signal_long_short(runs: DataFrame, bars: DataFrame) -> DataFrame:
    curves = evaluate_strategies(runs.where(F.col("strategy") == "long_short"), bars)
    return curves.select("run_id", "date", "position", "equity")


def curve_returns(curves: DataFrame, *keys: str) -> DataFrame:
    """Last equity over first equity minus one for each run with at least two trading days."""
    ends = curves.groupBy("run_id", *keys).agg(
        F.count(F.lit(1)).alias("days"), F.min_by("equity", "date").alias("first"), F.max_by("equity", "date").alias("last")
    )
    ends = ends.where(F.col("days") >= 2).select("run_id", *keys, (F.try_divide("last", "first") - 1).alias("ret"))
    return ends.where(F.col("ret").isNotNull())


def strategy_scorecard(runs: DataFrame, bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per strategy, how its runs did against buying and holding the same ticker over the same
    dates. Every run weighs the same; excess returns within ``tolerance`` of zero are zero."""
    own = curve_returns(evaluate_strategies(runs, bars), "strategy")
    held = curve_returns(buy_and_hold(runs, bars)).withColumnRenamed("ret", "held")
    excess = F.col("ret") - F.col("held")
    both = own.join(held, "run_id").withColumn("excess", F.when(F.abs(excess) > tolerance, excess).otherwise(0.0))
    return both.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("ret").alias("mean_return"),
        F.min("ret").alias("worst_return"),
        F.avg("excess").alias("mean_excess"),
        F.avg((F.col("excess") > 0).cast("int")).alias("beat_share"),
    )


def calendar_curve(curves: DataFrame) -> DataFrame:
    """Equity carried forward to every calendar day between a run's first and last
    trading day; runs with a null equity value are marked incomplete.

    Each trading day is laid out up to the next one, so the curves are read once and joined to
    nothing."""
    w = Window.partitionBy("run_id")
    so_far = w.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    until = F.greatest("date", F.coalesce(F.date_sub(F.lead("date").over(w.orderBy("date")), 1), F.col("date")))
    days = curves.select(
        "run_id",
        F.count_if(F.col("equity").isNull()).over(w).alias("_nulls"),
        F.last("equity", ignorenulls=True).over(so_far).alias("equity"),
        F.sequence("date", until).alias("_days"),
    )
    return days.select("run_id", F.explode("_days").alias("date"), "_nulls", "equity")


def performance_summary(curves: DataFrame, periods: int = ind.TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Return, volatility, drawdown, maximum drawdown and Sharpe ratio of each run's
    calendar-day equity curve (one window pass, one aggregate by run)."""
    cal = calendar_curve(curves)
    w = Window.partitionBy("run_id").orderBy("date")
    e = F.col("equity")
    ratio = F.try_divide(e, F.lag("equity").over(w))
    cal = cal.select(
        "run_id",
        "date",
        "_nulls",
        "equity",
        F.when(ratio > 0, F.log(ratio)).alias("lr"),
        F.lag("equity").over(w).isNotNull().alias("has_prev"),
        (F.try_divide(e, F.max("equity").over(w.rowsBetween(Window.unboundedPreceding, 0))) - 1).alias("fall"),
    )
    agg = cal.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("_nulls").alias("_nulls"),
        F.min_by("equity", "date").alias("e1"),
        F.max_by("equity", "date").alias("en"),
        F.min("equity").alias("emin"),
        F.stddev_pop("lr").alias("sd"),
        F.count("lr").alias("n_lr"),
        F.count_if("has_prev").alias("n_prev"),
        F.min("fall").alias("mdd"),
    )
    ret = F.try_divide(F.col("en"), F.col("e1")) - 1
    vol = F.when(F.col("n_lr") == F.col("n_prev"), F.lit(math.sqrt(periods)) * F.col("sd"))
    num = F.pow(1 + F.col("ret"), F.lit(periods) / F.col("days")) - 1
    out = agg.where((F.col("days") >= 2) & (F.col("_nulls") == 0)).select(
        "run_id",
        F.col("days").cast("int").alias("days"),
        ret.alias("ret"),
        vol.alias("vol"),
        F.least(F.lit(0.0), F.try_divide(F.col("emin"), F.col("e1")) - 1).alias("dd"),
        "mdd",
    )
    sharpe = (
        F.when(F.col("vol").isNull(), None)
        .when(num == 0, F.lit(0.0))
        .otherwise(F.try_divide(num, F.col("vol")))
    )
    return out.withColumn("sharpe", sharpe)


def trade_log_lines(orders: DataFrame) -> DataFrame:
    """One audit line per order: fields joined by '|', doubles with four decimals, nulls
    empty."""
    line = format_fields(
        "|",
        F.col("run_id").cast("string"),
        F.date_format("date", "yyyy-MM-dd"),
        F.col("seq").cast("string"),
        F.col("side"),
        F.col("ticker"),
        fixed_decimals("qty"),
        fixed_decimals("value"),
        fixed_decimals("percent"),
    )
    return orders.select("run_id", "date", "seq", line.alias("line"))


CASH_TOLERANCE = 1e-9
OPENING = "map<string,double>"
#: Opening balances count from a day before any order.
OPENING_DAY = "0001-01-01"
SETTLED_SCHEMA = (
    "run_id long, date date, seq int, side string, ticker string, status string, "
    "trade_side string, trade_qty double, price double, cash_after double, position_after double"
)
SETTLED_COLUMNS = [c.split(" ")[0] for c in SETTLED_SCHEMA.split(", ")]


#: Turns of an account's day: it opens, closes become known, orders are settled.
OPENS, CLOSES, ORDERS = range(3)


def _num(x) -> float | None:
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


class Account:
    """Cash and positions of one account while its orders are settled in (date, seq) order.

    Sizes: quantity, value or percent (none means 100%, more than one is refused). Buys that
    overdraw are refused unless borrowing is allowed; sells beyond the holding are refused unless
    shorting is allowed; flat closes the holding. Before each order every holding is valued at
    its latest close; an account worth less than zero is then emptied when resetting is on, which
    gives a ``reset`` row for each ticker it held."""

    def __init__(self, run_id: int, cash: float, borrow: bool, short: bool, reset: bool, opening):
        self.run_id, self.cash, self.borrow, self.short, self.reset = run_id, cash, borrow, short, reset
        self.held: dict[str, float] = dict(opening if opening is not None else {})
        self.closes: dict[str, float] = {}

    def resets(self, date, seq) -> list[tuple]:
        """Empty the account if it is worth less than zero."""
        if not self.reset or self.cash + sum(q * self.closes.get(t, 0.0) for t, q in self.held.items()) >= 0:
            return []
        rows = [
            (self.run_id, date, seq, None, t, "reset", None, None, self.closes.get(t), 0.0, 0.0) for t, q in self.held.items() if q
        ]
        self.cash, self.held = 0.0, {}
        return rows

    def trade(self, side: str, t: str, qty, value, percent, price: float) -> tuple[str, float | None]:
        """Status of an order and the signed quantity that it trades."""
        hold = self.held.get(t, 0.0)
        sizes = [x for x in (qty, value, percent) if x is not None]
        if len(sizes) > 1:
            return "ambiguous_size", None
        if side == "flat":
            return ("filled", -hold) if hold else ("empty", None)
        if side not in ("buy", "sell"):
            return "unknown_side", None
        if qty is not None:
            q = qty
        elif value is not None:
            q = value / price if price else math.nan
        elif side == "buy":
            q = self.cash * (1.0 if percent is None else percent) / price if price else math.nan
        else:
            q = hold * (1.0 if percent is None else percent) if hold > 0 else 0.0
        if math.isnan(q) or q <= 0:
            return "empty", None
        if side == "buy":
            over = q * price > self.cash + abs(self.cash) * CASH_TOLERANCE
            return ("overdraw", None) if over and not self.borrow else ("filled", q)
        over = q > hold + abs(hold) * CASH_TOLERANCE
        return ("oversell", None) if over and not self.short else ("filled", -q)

    def settle(self, date, seq, side, t, qty, value, percent, price) -> list[tuple]:
        rows, status, signed = [], "no_bar", None
        if price is not None:
            rows = self.resets(date, seq)
            status, signed = self.trade((side or "").lower(), t, qty, value, percent, price)
        done = (None, None)
        if signed is not None:
            self.cash -= signed * price
            self.held[t] = self.held.get(t, 0.0) + signed
            done = ("buy" if signed > 0 else "sell", abs(signed))
        return [*rows, (self.run_id, date, seq, side, t, status, *done, price, self.cash, self.held.get(t, 0.0))]


def _settle_sorted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle accounts that follow each other, each in the order of its days and turns.

    The account goes on from frame to frame, so memory holds one frame and one account's
    holdings, however many orders the account has."""
    account = None
    for frame in frames:
        rows = []
        for e in frame.itertuples(index=False):
            if e.turn == OPENS:
                account = Account(e.run_id, float(e.cash), bool(e.allow_borrow), bool(e.allow_short), bool(e.reset_negative), e.opening)
            elif account is None or e.run_id != account.run_id:
                continue
            elif e.turn == CLOSES:
                account.closes[e.ticker] = e.price
            else:
                rows += account.settle(e.date, e.seq, e.side, e.ticker, _num(e.qty), _num(e.value), _num(e.percent), _num(e.price))
        yield pd.DataFrame(rows, columns=SETTLED_COLUMNS)


def held_tickers(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Every ticker an account may hold: those it orders and those it starts with."""
    ordered = orders.select("run_id", "ticker")
    return ordered.union(runs.select("run_id", F.explode(F.map_keys("opening")))).distinct()


def settle_orders(orders: DataFrame, bars: DataFrame, runs: DataFrame, closes: DataFrame | None = None) -> DataFrame:
    """Every order with its outcome, the trade it made (if any), and the account's cash and
    position in that ticker afterwards. Orders fill at the same day's close of their
    ticker; an order on a day without a bar is ignored. ``runs`` may have ``opening``, a map
    of tickers to the positions an account starts with. ``closes`` may give the latest closes
    of every day (see :func:`indicators.daily_closes`) where they are at hand."""
    if "opening" not in runs.columns:
        runs = runs.withColumn("opening", F.lit(None).cast(OPENING))
    # Only accounts that may be reset are valued, at each of their order days.
    valued = runs.where("reset_negative").select("run_id", "opening")
    days = orders.select("run_id", "date").distinct().join(held_tickers(orders.join(valued, "run_id", "left_semi"), valued), "run_id")
    if closes is None:
        needed = days.select("ticker", "date").union(orders.select("ticker", "date"))
        closes = ind.daily_closes(bars, needed.groupBy("ticker").agg(F.max("date").alias("last_day")))
    marks = days.join(closes, ["ticker", "date"]).select("run_id", "date", "ticker", "price", F.lit(CLOSES).alias("turn"))
    priced = orders.join(closes, ["ticker", "date"], "left").select(
        *orders.columns, F.when(F.col("bar_date") == F.col("date"), F.col("price")).alias("price"), F.lit(ORDERS).alias("turn")
    )
    accounts = runs.select("run_id", "cash", "allow_borrow", "allow_short", "reset_negative", "opening", F.lit(OPENS).alias("turn"))
    events = priced.unionByName(marks, allowMissingColumns=True).unionByName(accounts, allowMissingColumns=True)
    # Accounts are independent: spread them over every core rather than letting a small
    # shuffle collapse the Python step into one task.
    spread = events.repartition(events.sparkSession.sparkContext.defaultParallelism, "run_id")
    ordered = spread.sortWithinPartitions("run_id", F.col("turn") != OPENS, "date", "turn", "seq", "ticker", "side")
    return ordered.mapInPandas(_settle_sorted, SETTLED_SCHEMA)


#: Place of a settled row in its account's history: an order's own row follows its resets.
TURN = ("date", "seq", "own")


def year_statements(settled: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statements of the accounts that ordered in one load of settled orders, and the cash and
    holdings with which every account goes on (``run_id``, ``cash``, ``opening``)."""
    settled = settled.withColumn("own", F.col("status") != "reset")
    turn, filled = F.struct(*TURN), F.count_if(F.col("status") == "filled").alias("trades")
    cash = settled.groupBy("run_id").agg(F.max_by("cash_after", turn).alias("closing"), filled)
    cash = accounts.select("run_id", F.col("cash").alias("opening")).join(cash, "run_id", "left")
    traded = settled.groupBy("run_id", "ticker").agg(F.max_by("position_after", turn).alias("closing"), filled)
    held = accounts.select("run_id", F.explode("opening").alias("ticker", "opening"))
    assets = held.join(traded, ["run_id", "ticker"], "full").select(
        "run_id", "ticker", F.coalesce("opening", F.lit(0.0)).alias("opening"),
        F.coalesce("closing", "opening").alias("closing"), F.coalesce("trades", F.lit(0)).alias("trades"),
    )
    active = cash.where(F.col("closing").isNotNull())
    listed = assets.where((F.col("opening") != 0) | (F.col("trades") > 0)).join(active.select("run_id"), "run_id", "left_semi")
    rows = active.select("run_id", F.lit("cash").alias("asset"), "opening", "closing", "trades").union(
        listed.select("run_id", "ticker", "opening", "closing", "trades")
    )
    kept = assets.where(F.col("closing") != 0).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("ticker", "closing"))).alias("opening")
    )
    balances = cash.select("run_id", F.coalesce("closing", "opening").alias("cash")).join(kept, "run_id", "left")
    return rows, balances


def account_statements(orders: DataFrame, bars: DataFrame, runs: DataFrame, folder: str) -> DataFrame:
    """Opening and closing cash and holdings of every account and year in which it ordered.

    Orders are loaded one calendar year at a time. Each load starts from the balances saved by
    the one before, in ``folder``, and reads no older orders; settled orders and statements are
    saved there too. Bars are read once: their daily closes are saved by year."""
    spark = orders.sparkSession
    rules = runs.select("run_id", "allow_borrow", "allow_short", "reset_negative")
    opening = F.col("opening") if "opening" in runs.columns else F.lit(None)
    balances = runs.select("run_id", "cash", opening.cast(OPENING).alias("opening"))

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    year = F.year("date")
    years = orders.where(year.isNotNull()).groupBy(year).agg(F.max("date")).collect()
    last_day = bars.select("ticker").distinct().withColumn("last_day", F.lit(max((day for _, day in years), default=None)).cast("date"))
    calendar = ind.daily_closes(bars, last_day)
    calendar.repartition(year).withColumn("year", year).write.partitionBy("year").parquet(f"{folder}/closes")
    closes = spark.read.schema("ticker string, date date, price double, bar_date date, year int").parquet(f"{folder}/closes")
    columns = "run_id long, asset string, opening double, closing double, trades long"
    saved(spark.createDataFrame([], columns), "statements/year=0")
    for number, _ in sorted(years):
        load = settle_orders(orders.where(year == number), bars, balances.join(rules, "run_id"), closes.where(F.col("year") == number).drop("year"))
        settled = saved(load, f"settled/year={number}")
        rows, after = year_statements(settled, balances)
        saved(rows, f"statements/year={number}")
        balances = saved(after, f"balances/year={number}")
    back = spark.read.schema(f"{columns}, year int").parquet(f"{folder}/statements")
    return back.select("run_id", "year", "asset", "opening", "closing", "trades")


def mark_to_market(settled: DataFrame, runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Each account valued on every calendar day of its range: the cash after its latest
    settled order (the starting cash before the first) plus every holding at its ticker's
    latest close on or before that day (zero before the ticker's first bar). Orders before
    the range count for cash and holdings alike, and so do resets and opening positions.

    Cash and positions change only on order days, so they are kept as steps and laid out
    per day without a running scan; prices come from a per-ticker daily close calendar
    joined on (ticker, date)."""
    if "opening" not in runs.columns:
        runs = runs.withColumn("opening", F.lit(None).cast(OPENING))
    ranges = run_ranges(runs).select("run_id", "cash", "range_start", "range_end")
    # An order's own row comes after the resets it caused.
    turn = F.struct("seq", (F.col("status") != "reset").alias("own"))
    before = F.lit(OPENING_DAY).cast("date").alias("date")
    cash_steps = settled.groupBy("run_id", "date").agg(F.max_by("cash_after", turn).alias("cash"))
    steps = ranges.select("run_id", before, "cash").unionByName(cash_steps)
    steps = steps.join(ranges.select("run_id", F.col("range_start").alias("_start"), F.col("range_end").alias("_end")), "run_id")
    steps = steps.where(F.col("date") <= F.col("_end"))
    cash = ind.spread_over_days(steps, ["run_id"], F.col("_end"), F.col("_start"))

    opened = runs.select("run_id", before, F.explode("opening").alias("ticker", "position"))
    pos_steps = (
        settled.groupBy("run_id", "ticker", "date")
        .agg(F.max_by("position_after", turn).alias("position"))
        .unionByName(opened)
        .join(ranges.select("run_id", F.col("range_start").alias("_start"), F.col("range_end").alias("_end")), "run_id")
        .where(F.col("date") <= F.col("_end"))
    )
    held = ind.spread_over_days(pos_steps, ["run_id", "ticker"], F.col("_end"), F.col("_start"))
    last_day = pos_steps.groupBy("ticker").agg(F.max("_end").alias("last_day"))
    priced = held.join(ind.daily_closes(bars, last_day), ["ticker", "date"], "left")
    holdings = priced.groupBy("run_id", "date").agg(
        F.sum(F.col("position") * F.coalesce("price", F.lit(0.0))).alias("holdings")
    )
    out = cash.join(holdings, ["run_id", "date"], "left")
    return out.select(
        "run_id", "date", "cash", F.coalesce("holdings", F.lit(0.0)).alias("holdings"),
        (F.col("cash") + F.coalesce("holdings", F.lit(0.0))).alias("value"),
    )


def draw_runs(
    bars: DataFrame,
    n: int,
    seed: int,
    strategy: str,
    min_days: int = 30,
    max_days: int = 720,
    cash: float = 1_000_000.0,
) -> DataFrame:
    """Reproducible random back-test runs: each run draws a ticker and a date range from a
    seeded hash of its number (no driver-side random state). Start dates fall inside the
    ticker's bar history; a drawn range longer than the remaining history is cut at its
    last bar, and reversed ranges cannot occur."""
    spark = bars.sparkSession
    spans = ind.series(bars).groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    indexed = global_index(spans, "ticker", "t_idx").join(spans, "ticker")
    count = indexed.agg(F.count(F.lit(1)).alias("tickers"))
    ids = spark.range(n).withColumnRenamed("id", "run_id")
    # ``count`` is one row by construction, so broadcasting it is always safe; it is
    # attached through a constant key (a hash join, not a nested-loop join).
    draws = ids.withColumn("_one", F.lit(1)).join(F.broadcast(count.withColumn("_one", F.lit(1))), "_one")
    h1 = F.xxhash64(F.lit(seed), F.col("run_id"), F.lit(1))
    h2 = F.xxhash64(F.lit(seed), F.col("run_id"), F.lit(2))
    h3 = F.xxhash64(F.lit(seed), F.col("run_id"), F.lit(3))
    draws = draws.select("run_id", (F.pmod(h1, F.col("tickers")) + 1).alias("t_idx"), h2.alias("_h2"), h3.alias("_h3"))
    runs = draws.join(indexed, "t_idx")
    span_days = F.datediff("last", "first")
    start = F.date_add("first", F.pmod(F.col("_h2"), span_days + 1).cast("int"))
    length = F.lit(min_days) + F.pmod(F.col("_h3"), F.lit(max_days - min_days + 1))
    end = F.least(F.col("last"), F.date_add(start, length.cast("int")))
    return runs.select(
        "run_id", F.lit(strategy).alias("strategy"), "ticker", start.alias("start_date"), end.alias("end_date"),
        F.lit(cash).alias("cash"),
        F.lit(False).alias("allow_borrow"),
        F.lit(True).alias("allow_short"),
        F.lit(True).alias("reset_negative"),
    )


def crossover_walk_forward(bars: DataFrame, fast=range(5, 21), slow=range(25, 201, 25), default=(FAST, SLOW)) -> DataFrame:
    """The crossover pair with the best return of each year, tested on the year after it.

    A pair holds the ticker on the day after its fast average was above its slow one. All pairs
    share one pass over a ticker's moving sums; each bar then gives one factor per pair, which is
    multiplied up per year before anything is shuffled by pair."""
    b = ind.series(bars).select("ticker", "date", "close")
    w = ind.by_ticker()
    sums = b.withColumns({f"_s{n}": ind.moving_sum(n) for n in (*fast, *slow)} | {"_n": ind.bar_number()})

    def held(f: int, s: int):
        above = (F.col("_n") >= max(f, s)) & (F.lit(s) * F.col(f"_s{f}") > F.lit(f) * F.col(f"_s{s}"))
        return F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), above.cast("int").alias("held"))

    pairs = [(f, s) for f in fast for s in slow]
    nothing = F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), F.lit(0).alias("held")) for f, s in pairs])
    placed = sums.select("ticker", "date", "close", F.array(*[held(f, s) for f, s in pairs]).alias("positions"))
    change = F.coalesce(F.try_divide(F.col("close"), F.lag("close").over(w)) - 1, F.lit(0.0))
    days = placed.select(
        "ticker", F.year("date").alias("year"), change.alias("change"), F.coalesce(F.lag("positions").over(w), nothing).alias("before")
    )
    factors = days.select("ticker", "year", "change", F.inline("before"))
    years = factors.groupBy("ticker", "year", "fast", "slow").agg((F.product(1 + F.col("held") * F.col("change")) - 1).alias("ret"))
    pair = F.struct("fast", "slow")
    each = years.groupBy("ticker", "year").agg(
        F.max("ret").alias("best"), F.collect_list(F.struct("fast", "slow", "ret")).alias("tried"),
        F.max(F.when(pair == F.struct(F.lit(default[0]).alias("fast"), F.lit(default[1]).alias("slow")), F.col("ret"))).alias("default_return"),
    )
    good = F.filter("tried", lambda x: x["ret"] >= F.col("best") - 1e-9)
    tuned = each.select("ticker", (F.col("year") + 1).alias("year"), F.array_min(good).alias("tuned"))
    tested = each.join(tuned, ["ticker", "year"])
    same = F.filter("tried", lambda x: (x["fast"] == F.col("tuned.fast")) & (x["slow"] == F.col("tuned.slow")))
    return tested.select(
        "ticker", "year", "tuned.fast", "tuned.slow", F.col("tuned.ret").alias("tuned_return"),
        F.get(same, 0)["ret"].alias("next_return"), "default_return",
    )
