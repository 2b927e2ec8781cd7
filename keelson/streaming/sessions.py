"""Streaming click sessions and tick averages."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from keelson.functions.time import millis_to_ts
from keelson.operators import ticks as tk
from keelson.operators.ads import SESSION_GAP_MS
from keelson.operators.records import one_per_record
from keelson.runtime import scratch_path
from keelson.schemas import TICKS, USER_CLICKS
from keelson.streaming import runner


def session_counts_stream(clicks: DataFrame, gap_minutes: int = 5, grace_minutes: int = 1) -> DataFrame:
    """Clicks per user session from a click stream. The watermark trails event time by gap
    plus grace, so a late click can still bridge two open sessions; a session is emitted
    once (append mode) when the watermark passes its end, and its state is then dropped."""
    t = clicks.where(F.col("created_time").isNotNull()).withColumn("event_time", millis_to_ts("created_time"))
    t = t.withWatermark("event_time", f"{gap_minutes + grace_minutes} minutes")
    t = t.dropDuplicatesWithinWatermark(["partition", "offset"])
    grouped = t.groupBy("user_id", F.session_window("event_time", f"{gap_minutes} minutes"))
    return grouped.agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("clicks")
    ).select("user_id", "session_start", "session_end", "clicks")


def run_session_counts(spark: SparkSession, path: str, work: str, files_per_trigger=None) -> DataFrame:
    s = runner.file_stream(spark, path, USER_CLICKS, files_per_trigger=files_per_trigger)
    runner.run(session_counts_stream(s), runner.folder_sink(f"{work}/sessions"), f"{work}/checkpoint", "append")
    return runner.read_appended(spark, f"{work}/sessions")


#: A user's sessions: first and last click time, clicks and late clicks of each, in order.
SESSIONS = "starts array<bigint>, ends array<bigint>, clicks array<bigint>, late array<bigint>"


class SessionBook:
    """The sessions of one user, kept apart by more than ``gap_ms``."""

    def __init__(self, gap_ms: int, saved=None):
        self.gap = gap_ms
        self.starts, self.ends, self.clicks, self.late = ([*column] for column in saved or ([], [], [], []))

    def add(self, time: int, late: bool = False) -> tuple[int, list[int]]:
        """Take in one click. Returns the place of its session and the starts of the sessions
        that are now part of it: none, the one it joins, or the two that it links."""
        first, stop = bisect_left(self.ends, time - self.gap), bisect_right(self.starts, time + self.gap)
        replaced = self.starts[first:stop]
        merged = (
            min([time, *replaced]), max([time, *self.ends[first:stop]]),
            sum(self.clicks[first:stop]) + 1, sum(self.late[first:stop]) + late,
        )
        for column, value in zip(self.columns(), merged, strict=True):
            column[first:stop] = [value]
        return first, replaced

    def columns(self) -> tuple[list[int], ...]:
        return self.starts, self.ends, self.clicks, self.late


class SessionProcessor(StatefulProcessor):
    """Keeps the sessions of each user. A batch reads its own clicks and the sessions of their users.

    Most users have few clicks in a batch, so clicks and reports are plain rows: setting up a data
    frame for each user would cost far more than the work on it. ``READS`` names the columns that a
    row has after its user."""

    def __init__(self, gap_ms: int):
        self.gap = gap_ms

    def init(self, handle) -> None:
        self.state = handle.getValueState("sessions", SESSIONS)

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        book = SessionBook(self.gap, self.state.get())
        yield from self.report(key[0], book, rows)
        self.state.update(book.columns())


class SessionChanges(SessionProcessor):
    """Reports every session that a batch changed, and withdraws those that became part of others."""

    READS = ["created_time", "late"]
    SCHEMA = "user_id string, start bigint, end bigint, clicks bigint, late_clicks bigint"

    def report(self, user: str, book: SessionBook, rows: Iterator[Row]) -> Iterator[Row]:
        touched = set()
        for _, time, late in rows:
            place, replaced = book.add(time, late)
            touched.update(replaced, [book.starts[place]])
        for start in sorted(touched):
            k = bisect_left(book.starts, start)
            there = k < len(book.starts) and book.starts[k] == start
            end, clicks, late_clicks = (book.ends[k], book.clicks[k], book.late[k]) if there else (None, None, None)
            yield Row(user_id=user, start=start, end=end, clicks=clicks, late_clicks=late_clicks)


class SessionReports(SessionProcessor):
    """Reports for every click the session that holds it once it has arrived."""

    READS = ["arrival_time", "offset", "partition", "created_time"]
    SCHEMA = "partition int, offset bigint, user_id string, start bigint, end bigint, clicks bigint, replaced int"

    def report(self, user: str, book: SessionBook, rows: Iterator[Row]) -> Iterator[Row]:
        clicks = [(arrived, offset, partition, time) for _, arrived, offset, partition, time in rows]
        clicks.sort(key=lambda click: [(value is None, value) for value in click[:3]], reverse=True)
        # Taken from the end, a click no longer needs memory once it is reported.
        while clicks:
            _, offset, partition, time = clicks.pop()
            place, replaced = book.add(time)
            yield Row(
                partition=partition, offset=offset, user_id=user, start=book.starts[place], end=book.ends[place],
                clicks=book.clicks[place], replaced=len(replaced),
            )


def _run_sessions(spark: SparkSession, path: str, work: str, processor: SessionProcessor, late_after_ms: int, files_per_trigger, sink) -> None:
    clicks = one_per_record(runner.file_stream(spark, path, USER_CLICKS, files_per_trigger=files_per_trigger))
    clicks = clicks.where(F.col("created_time").isNotNull()).withColumn("arrival_time", F.unix_micros("arrival_time"))
    late = F.col("arrival_time") > (F.col("created_time") + late_after_ms) * 1000
    clicks = clicks.withColumn("late", late).select("user_id", *processor.READS)
    found = clicks.groupBy("user_id").transformWithState(processor, processor.SCHEMA, "Append", "None")
    runner.run(found, sink, f"{work}/checkpoint")


def session_counts(
    spark: SparkSession, path: str, work_dir: str | None = None, gap_ms: int = SESSION_GAP_MS, late_after_ms: int | None = None,
    files_per_trigger=None,
) -> DataFrame:
    """Sessions over every click so far. The stream corrects sessions that a late click extends or
    joins, so a run reads new clicks only. ``late_after_ms`` adds how many clicks arrived that late."""
    work = work_dir or scratch_path(spark, "click-sessions")
    key = ["user_id", "start"]
    sink = runner.changelog_sink(f"{work}/sessions", key)
    _run_sessions(spark, path, work, SessionChanges(gap_ms), late_after_ms or 0, files_per_trigger, sink)
    current = runner.read_changelog_state(spark, f"{work}/sessions", key).where(F.col("clicks").isNotNull())
    late = [] if late_after_ms is None else ["late_clicks"]
    return current.select("user_id", *_span(), "clicks", *late)


def session_updates(
    spark: SparkSession, path: str, work_dir: str | None = None, gap_ms: int = SESSION_GAP_MS, files_per_trigger=None
) -> DataFrame:
    """For every click the session that held it right after it arrived, and how many sessions
    reported before are now part of that one. Rows minus ``replaced`` is the number of sessions."""
    work = work_dir or scratch_path(spark, "session-updates")
    _run_sessions(spark, path, work, SessionReports(gap_ms), 0, files_per_trigger, runner.folder_sink(f"{work}/sessions"))
    return runner.read_appended(spark, f"{work}/sessions").select("partition", "offset", "user_id", *_span(), "clicks", "replaced")


def _span() -> list[Column]:
    return [millis_to_ts("start").alias("session_start"), millis_to_ts("end").alias("session_end")]


class NewestTicksSink(runner.FolderSink):
    """Keeps, of each batch, the last n ticks of every symbol and interval."""

    def __init__(self, root: str, n: int, every_seconds: int):
        super().__init__(root)
        self.n, self.every_seconds = n, every_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(tk.newest_ticks(batch, self.n, self.every_seconds), batch_id)


def tick_average_stream(
    spark: SparkSession, path: str, work_dir: str | None = None, n: int = 10, every_seconds: int = 10
) -> DataFrame:
    """Rounded mean of each symbol's last n prices at every trigger before which it traded.

    The replay clock is the arrival time. The stream keeps each symbol's last n prices per
    interval across restarts, so neither the cut into batches nor their order matters."""
    work = work_dir or scratch_path(spark, "tick-averages")
    priced = tk.priced_ticks(runner.file_stream(spark, path, TICKS))
    runner.run(priced, NewestTicksSink(f"{work}/ticks", n, every_seconds), f"{work}/checkpoint")
    newest = tk.merge_newest_ticks(runner.read_appended(spark, f"{work}/ticks"), n)
    return tk.trigger_averages(newest, n, every_seconds)
