"""Price-series indicators for every ticker and date at once.

Bars form one long table (ticker, date, ...). Every indicator is a window function over
``partitionBy(ticker).orderBy(date)``, so indicators that share a frame are computed in one
sort per ticker. A value on a date only ever uses that date and earlier ones. Frames count
bars, not days; a frame that is not yet full gives null (warm-up).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 250


def by_ticker():
    """The per-ticker date ordering every indicator shares."""
    return Window.partitionBy("ticker").orderBy("date")


def frame(n: int | None):
    """The last n bars up to this one; None is the expanding frame."""
    if n is None:
        return by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    return by_ticker().rowsBetween(-(n - 1), 0)


def series(bars: DataFrame) -> DataFrame:
    """Distinct bars: rows equal in (ticker, date) are copies of one bar. They are dealt out by
    ticker, so windows per ticker that follow need no further shuffle."""
    return bars.repartition("ticker").dropDuplicates(["ticker", "date"])


def bar_number() -> Column:
    return F.row_number().over(by_ticker())


def full(n: int) -> Column:
    """True once the frame of n bars is full."""
    return bar_number() >= n


def _p(price: str) -> Column:
    return F.col(price)


def moving_sum(n: int, price: str = "close") -> Column:
    return F.sum(_p(price)).over(frame(n))


def moving_average(n: int, price: str = "close") -> Column:
    return F.when(full(n), F.avg(_p(price)).over(frame(n)))


def moving_high(n: int, price: str = "close") -> Column:
    return F.when(full(n), F.max(_p(price)).over(frame(n)))


def moving_low(n: int, price: str = "close") -> Column:
    return F.when(full(n), F.min(_p(price)).over(frame(n)))


def first_in_frame(n: int | None, price: str = "close") -> Column:
    return F.first(_p(price)).over(frame(n))


def price_at(offset: int, price: str = "close") -> Column:
    """-1 is today's bar, -k is k-1 bars back; k >= 0 is the (k+1)-th bar of history,
    clamped to today while that bar is still in the future."""
    if offset < 0:
        return F.lag(_p(price), -offset - 1).over(by_ticker()) if offset < -1 else _p(price)
    return F.coalesce(F.nth_value(_p(price), offset + 1).over(frame(None)), _p(price))


def price_window(n: int, price: str = "close") -> Column:
    return F.when(full(n), F.collect_list(_p(price)).over(frame(n)))


def period_return(n: int, price: str = "close") -> Column:
    return F.when(full(n), F.try_divide(_p(price), first_in_frame(n, price)) - 1)


def _safe_log(ratio: Column) -> Column:
    return F.when(ratio > 0, F.log(ratio))


def period_log_return(n: int, price: str = "close") -> Column:
    return F.when(full(n), _safe_log(F.try_divide(_p(price), first_in_frame(n, price))))


def step_return(step: int = 1, price: str = "close") -> Column:
    return F.try_divide(_p(price), F.lag(_p(price), step).over(by_ticker())) - 1


def step_log_return(step: int = 1, price: str = "close") -> Column:
    return _safe_log(F.try_divide(_p(price), F.lag(_p(price), step).over(by_ticker())))


def with_log_returns(df: DataFrame, price: str = "close", name: str = "_lr") -> DataFrame:
    return df.withColumn(name, step_log_return(1, price))


def volatility(n: int, lr: str = "_lr", periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """sqrt(periods) x population deviation of the frame's n-1 one-bar log returns; null
    while the frame is short or any of its returns is undefined."""
    returns = by_ticker().rowsBetween(-(n - 2), 0)
    complete = F.count(F.col(lr)).over(returns) == n - 1
    return F.when(full(n) & complete, F.lit(math.sqrt(periods)) * F.stddev_pop(F.col(lr)).over(returns))


def drawdown(n: int, price: str = "close") -> Column:
    """min(0, lowest / first - 1) over the frame."""
    ratio = F.try_divide(F.min(_p(price)).over(frame(n)), first_in_frame(n, price)) - 1
    return F.when(full(n) & ratio.isNotNull(), F.least(F.lit(0.0), ratio))


def max_drawdown(n: int, price: str = "close") -> Column:
    """Worst price / running peak - 1 inside the frame, the peak restarting at the frame's
    first bar. The n frame prices are folded left to right inside the JVM, which suits short
    frames; :func:`with_max_drawdown` takes long ones."""
    prices = F.collect_list(_p(price)).over(frame(n))
    init = F.struct(F.lit(None).cast("double").alias("peak"), F.lit(0.0).alias("mdd"))

    def step(acc, p):
        peak = F.greatest(acc["peak"], p)
        return F.struct(peak.alias("peak"), F.least(acc["mdd"], F.try_divide(p, peak) - 1).alias("mdd"))

    return F.when(full(n), F.aggregate(prices, init, step)["mdd"])


def with_max_drawdown(bars: DataFrame, n: int, name: str, price: str = "close") -> DataFrame:
    """``bars`` with the same value as :func:`max_drawdown`, at a cost that doesn't grow with ``n``.

    A ticker's bars are cut into blocks of ``n``, so a frame is the end of one block and the
    beginning of the next. The highest and lowest price and the worst fall of every beginning
    and end are running values, and two neighbouring parts give those of the frame: the worst
    fall lies within one of them or leads from the peak of the first to the low of the second."""
    place = F.row_number().over(by_ticker()) - 1
    placed = bars.withColumns({"_place": place, "_block": F.floor(place / n)})
    block = Window.partitionBy("ticker", "_block")
    begun = block.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    left = block.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    sides = placed.withColumns({
        "_peak": F.max(price).over(begun), "_low": F.min(price).over(begun),
        "_later_peak": F.max(price).over(left), "_later_low": F.min(price).over(left),
    })
    falls = sides.withColumns({
        "_fall": F.min(F.try_divide(_p(price), F.col("_peak")) - 1).over(begun),
        "_later_fall": F.min(F.try_divide(F.col("_later_low"), _p(price)) - 1).over(left),
    })
    first = F.lag(F.struct("_later_peak", "_later_fall"), n - 1).over(by_ticker())
    merged = falls.withColumn("_first", first)
    across = F.least(F.col("_first._later_fall"), F.try_divide(F.col("_low"), F.col("_first._later_peak")) - 1)
    whole_block = F.col("_place") % n == n - 1
    worst = F.least(F.lit(0.0), F.col("_fall"), F.when(~whole_block, across))
    return merged.select(*bars.columns, F.when(F.col("_place") >= n - 1, worst).alias(name))


def history_indicators(bars: DataFrame) -> DataFrame:
    """Return, risk and price range of every ticker over its whole history up to each date.

    Every column is a running value or follows from some, so a bar costs the same however long
    the history is. The first bar has no return yet: it counts as zero, with no volatility."""
    b = with_log_returns(series(bars).select("ticker", "date", "close"))
    upto = frame(None)
    change = F.col("close") - F.lag("close").over(by_ticker())
    b = b.withColumns({
        "bars": F.row_number().over(by_ticker()), "first": first_in_frame(None), "high": F.max("close").over(upto),
        "low": F.min("close").over(upto), "mean": F.avg("close").over(upto), "change": change,
    })
    only = F.col("bars") == 1
    ratio = F.try_divide(F.col("close"), F.col("first"))
    alike = F.min("_lr").over(upto) == F.max("_lr").over(upto)
    complete = (F.count("_lr").over(upto) == F.col("bars") - 1) & ~only
    spread = F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)) * F.stddev_pop("_lr").over(upto)
    gain = F.avg(F.when(F.col("change") > 0, F.col("change"))).over(upto)
    loss = F.avg(F.when(F.col("change") < 0, -F.col("change"))).over(upto)
    out = b.select(
        "ticker", "date", F.col("bars").cast("bigint").alias("bars"), F.when(only, 0.0).otherwise(ratio - 1).alias("ret"),
        F.when(only, 0.0).otherwise(_safe_log(ratio)).alias("log_ret"), "mean", "high", "low",
        F.when(complete, F.when(alike, 0.0).otherwise(spread)).alias("vol"),
        F.when(only, 0.0).otherwise(F.least(F.lit(0.0), F.try_divide(F.col("low"), F.col("first")) - 1)).alias("dd"),
        F.coalesce(F.least(F.lit(0.0), F.min(F.try_divide(F.col("close"), F.col("high")) - 1).over(upto)), F.lit(0.0)).alias("mdd"),
        F.coalesce(100 - 100 / (1 + gain / loss), F.lit(50.0)).alias("rsi"),
    )
    # A return needs the first price, and so does the fall from it.
    out = out.withColumn("dd", F.when(F.col("ret").isNotNull(), F.col("dd")))
    yearly = F.pow(1 + F.col("ret"), F.lit(float(TRADING_DAYS_PER_YEAR)) / F.col("bars")) - 1
    ratio = F.when(yearly == 0, 0.0).otherwise(F.try_divide(yearly, F.col("vol")))
    return out.withColumn("sharpe", ratio).select(
        "ticker", "date", "bars", "ret", "log_ret", "mean", "high", "low", "vol", "dd", "mdd", "sharpe", "rsi"
    )


def sharpe(ret: Column, vol: Column, n: int, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """((1 + ret)^(periods/n) - 1) / vol; 0 when the numerator is 0; no risk-free rate."""
    num = F.pow(1 + ret, F.lit(periods / n)) - 1
    return F.when(num.isNull(), None).when(num == 0, F.lit(0.0)).otherwise(F.try_divide(num, vol))


def rsi(n: int = 14, price: str = "close") -> Column:
    """100 - 100 / (1 + G/L) over the frame's n-1 differences, G the mean gain over days
    with a gain and L the mean loss over days with a loss; 50 when either is absent or the
    frame is short."""
    d = _p(price) - F.lag(_p(price), 1).over(by_ticker())
    diffs = by_ticker().rowsBetween(-(n - 2), 0)
    gain = F.avg(F.when(d > 0, d)).over(diffs)
    loss = F.avg(F.when(d < 0, -d)).over(diffs)
    value = 100 - 100 / (1 + gain / loss)
    return F.when(full(n) & gain.isNotNull() & loss.isNotNull(), value).otherwise(F.lit(50.0))


def overnight_gap() -> Column:
    """open / previous close - 1; 0 when there is no usable previous close or open."""
    prev = F.lag("close", 1).over(by_ticker())
    return F.coalesce(F.try_divide(F.col("open"), prev) - 1, F.lit(0.0))


def gap_ratio() -> Column:
    """(open - previous close) / (close - 1), the measure as the vendor report writes it;
    0 when undefined."""
    prev = F.lag("close", 1).over(by_ticker())
    return F.coalesce(F.try_divide(F.col("open") - prev, F.col("close") - 1), F.lit(0.0))


def with_gap_ratio(bars: DataFrame) -> DataFrame:
    b = series(bars).withColumn("gap2", gap_ratio())
    return b.select("ticker", "date", "gap2", F.sum("gap2").over(frame(None)).alias("cum_gap2"))


def exact_above(fast: int, slow: int, price: str = "close") -> Column:
    """MA(fast) > MA(slow), compared exactly as slow x sum(fast) > fast x sum(slow); null
    while either frame is short."""
    cond = F.lit(slow) * moving_sum(fast, price) > F.lit(fast) * moving_sum(slow, price)
    return F.when(full(fast) & full(slow), cond)


def exact_below(fast: int, slow: int, price: str = "close") -> Column:
    cond = F.lit(slow) * moving_sum(fast, price) < F.lit(fast) * moving_sum(slow, price)
    return F.when(full(fast) & full(slow), cond)


def price_vs_average(n: int, above: bool, price: str = "close") -> Column:
    """price > MA(n) (or <), compared exactly as n x price against the frame sum."""
    lhs = F.lit(n) * _p(price)
    cond = lhs > moving_sum(n, price) if above else lhs < moving_sum(n, price)
    return F.when(full(n), cond)


def adjust_bars(raw: DataFrame) -> DataFrame:
    """Open, high and low scaled by adjusted close / close; close replaced by adjusted
    close; volume unchanged; rows left incomplete are dropped."""
    f = F.try_divide(F.col("adj_close"), F.col("close"))
    out = series(raw).select(
        "ticker",
        "date",
        (F.col("open") * f).alias("open"),
        (F.col("high") * f).alias("high"),
        (F.col("low") * f).alias("low"),
        F.col("adj_close").alias("close"),
        "volume",
    )
    return out.dropna(subset=["open", "high", "low", "close", "volume"])


def indicator_panel(bars: DataFrame) -> DataFrame:
    """Close, MA10/25/200, 20-bar return, volatility, drawdown and maximum drawdown, RSI14
    and the overnight gap; all windows share one ticker/date ordering."""
    b = with_log_returns(series(bars).select("ticker", "date", "open", "close"))
    return b.select(
        "ticker",
        "date",
        "close",
        moving_average(10).alias("ma10"),
        moving_average(25).alias("ma25"),
        moving_average(200).alias("ma200"),
        period_return(20).alias("ret20"),
        volatility(20).alias("vol20"),
        drawdown(20).alias("dd20"),
        max_drawdown(20).alias("mdd20"),
        rsi(14).alias("rsi14"),
        overnight_gap().alias("gap"),
    )


def yearly_change(bars: DataFrame, years: int = 4) -> DataFrame:
    """Last close of each calendar year and its change on the nearest earlier year with
    bars, for the newest ``years`` years of each ticker."""
    yearly = (
        series(bars)
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(F.max_by("close", "date").alias("last_close"))
    )
    w = Window.partitionBy("ticker").orderBy("year")
    newest = Window.partitionBy("ticker").orderBy(F.col("year").desc())
    out = yearly.select(
        "ticker",
        "year",
        "last_close",
        (F.try_divide(F.col("last_close"), F.lag("last_close").over(w)) - 1).alias("change"),
        F.row_number().over(newest).alias("_recent"),
    )
    return out.where(F.col("_recent") <= years).drop("_recent")


def spread_over_days(steps: DataFrame, keys: list[str], last_day, first_day=None) -> DataFrame:
    """Lay a step function out per calendar day: each step row (keys, date, values...)
    holds from its date up to the day before its key's next step, the key's last step up
    to ``last_day``. ``first_day`` clips the front. The window per key only sees one row
    per step date, so its size is bounded by the key's calendar span, not by the data."""
    nxt = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    until = F.coalesce(F.date_sub(nxt, 1), last_day)
    start = F.col("date") if first_day is None else F.greatest(F.col("date"), first_day)
    values = [c for c in steps.columns if c not in (*keys, "date")]
    spans = steps.select(*keys, *values, start.alias("_from"), until.alias("_until"))
    spans = spans.where(F.col("_from") <= F.col("_until"))
    return spans.select(*keys, *[c for c in values if not c.startswith("_")], F.explode(F.sequence("_from", "_until")).alias("date"))


def daily_closes(bars: DataFrame, last_day: DataFrame) -> DataFrame:
    """Each ticker's latest close (``price``, ``bar_date``) on every calendar day from its first
    bar up to the ticker's ``last_day`` (a frame of ticker and last_day); at most one row per
    ticker and day, so it grows with the bar calendar, not with how many accounts hold it."""
    closes = series(bars).select("ticker", "date", F.col("close").alias("price"), F.col("date").alias("bar_date"))
    # Bars after a ticker's last needed day are never read.
    closes = closes.join(last_day, "ticker").where(F.col("date") <= F.col("last_day"))
    return spread_over_days(closes, ["ticker"], F.col("last_day")).drop("last_day")


def asof_price(probes: DataFrame, bars: DataFrame) -> DataFrame:
    """For each probe row (ticker, date, ...), the latest bar on or before its date, never a
    later one. Adds bar_date and price (null when no earlier bar exists). Probes meet the daily
    close calendar on ticker and date, so many probes of one ticker are spread over its days."""
    last_day = probes.groupBy("ticker").agg(F.max("date").alias("last_day"))
    return probes.join(daily_closes(bars, last_day), ["ticker", "date"], "left")


def on_trading_days(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows whose (ticker, date) has a bar; each row once however many bars match."""
    return df.join(bars.select("ticker", "date"), ["ticker", "date"], "left_semi")


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per ticker: landed rows, distinct bars, exact copies, bars with any missing vendor
    field, the longest run of consecutive bars with an unchanged close, and the first and
    last bar dates. Runs are found with a gaps-and-islands window over the distinct bars."""
    landed = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    b = series(bars)
    missing = F.lit(False)
    for c in ("open", "high", "low", "adj_close", "volume"):
        missing = missing | F.col(c).isNull()
    changed = F.coalesce(F.col("close") != F.lag("close").over(by_ticker()), F.lit(True)).cast("int")
    run_id = F.sum(changed).over(by_ticker().rowsBetween(Window.unboundedPreceding, 0))
    b = b.withColumn("_missing", missing).withColumn("_run", run_id)
    runs = b.groupBy("ticker", "_run").agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy("ticker").agg(F.max("_len").alias("longest_flat_run"))
    per = b.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if("_missing").alias("incomplete_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    out = per.join(landed, "ticker").join(longest, "ticker")
    return out.select(
        "ticker", "rows", "bars", (F.col("rows") - F.col("bars")).alias("copies"), "incomplete_bars",
        "longest_flat_run", "first_date", "last_date",
    )
