"""Time arithmetic that never depends on the session time zone.

Epoch values are turned into instants, UTC dates and UTC text by integer arithmetic, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp instant (null stays null)."""
    return F.timestamp_millis(_col(ms))


def millis_to_utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def ts_to_utc_date(ts) -> Column:
    """UTC calendar date of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(US_PER_DAY)).cast("int"))


def ts_floor(ts, seconds: int) -> Column:
    """Truncate an instant to an epoch-aligned bucket of ``seconds`` (UTC hours, 10 s ticks ...)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def millis_floor(ms, millis: int) -> Column:
    """Start of the epoch-aligned bucket of ``millis`` holding an epoch-millisecond time, in ms."""
    return F.floor(_col(ms) / F.lit(millis)) * F.lit(millis)


def millis_to_iso_utc(ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text in UTC."""
    m = _col(ms)
    day = F.floor(m / F.lit(MS_PER_DAY))
    rest = m - day * F.lit(MS_PER_DAY)
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(rest / 3_600_000).cast("int"),
        F.floor(rest % 3_600_000 / 60_000).cast("int"),
        F.floor(rest % 60_000 / 1000).cast("int"),
        (rest % 1000).cast("int"),
    )
    return F.when(m.isNotNull(), F.concat(date_text, F.lit("T"), clock, F.lit("Z")))


def epoch_to_utc(df, col: str, ts_name: str, text_name: str):
    """Add the instant and its ISO-8601 UTC text for an epoch-millisecond column."""
    return df.withColumns({ts_name: millis_to_ts(col), text_name: millis_to_iso_utc(col)})
