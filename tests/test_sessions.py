"""Session reports against a plain replay of the clicks, and restarts in between."""

from pyspark.sql import functions as F

from keelson.plans import ads as jobs
from keelson.streaming import sessions


def replayed(clicks, gap=300_000):
    """Each click's session right after it arrived, from sets of click times."""
    users, out = {}, set()
    for c in sorted(clicks, key=lambda c: (c.arrival_time, c.offset, c.partition)):
        near = [s for s in users.setdefault(c.user_id, []) if any(abs(t - c.created_time) <= gap for t in s)]
        users[c.user_id] = [s for s in users[c.user_id] if s not in near]
        joined = sorted([c.created_time, *(t for s in near for t in s)])
        users[c.user_id].append(joined)
        out.add((c.partition, c.offset, c.user_id, joined[0], joined[-1], len(joined), len(near)))
    return out


def told(df):
    millis = [F.unix_millis(c).alias(c) for c in ("session_start", "session_end")]
    rows = df.select("partition", "offset", "user_id", *millis, "clicks", "replaced").collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_updates_match_a_replay_across_restarts(spark, odd, tmp_dir):
    clicks = spark.read.parquet(f"{odd}/user_clicks.parquet")
    rows = clicks.dropDuplicates(["partition", "offset"]).where("created_time is not null").collect()
    expected = replayed(rows)
    assert told(jobs.session_updates(spark, odd)) == expected
    assert {r[-1] for r in expected} >= {0, 1}
    middle = sorted(r.arrival_time for r in rows)[len(rows) // 2]
    for k, part in enumerate([F.col("arrival_time") < middle, F.col("arrival_time") >= middle]):
        clicks.where(part).write.parquet(f"{tmp_dir}/src/b={k}")
        found = sessions.session_updates(spark, f"{tmp_dir}/src", f"{tmp_dir}/work")
    assert told(found) == expected
    sizes = jobs.user_session_counts(spark, odd).count()
    assert len(expected) - sum(r[-1] for r in expected) == sizes


def test_a_click_can_link_two_sessions():
    book = sessions.SessionBook(5)
    assert [len(book.add(t)[1]) for t in (10, 20, 40, 15, 40, 46)] == [0, 0, 0, 2, 1, 0]
    assert book.columns() == ([10, 40, 46], [20, 40, 46], [3, 2, 1], [0, 0, 0])


def test_reports_take_plain_rows_in_order_of_arrival():
    clicks = [("u", 5, 1, 0, 400_000), ("u", None, 3, 0, 250_000), ("u", 3, 2, 0, 0), ("u", 3, 1, 0, 900_000), ("u", 3, 2, 1, 0)]
    found = sessions.SessionReports(300_000).report("u", sessions.SessionBook(300_000), iter(clicks))
    assert [(r.offset, r.partition, r.start, r.end, r.clicks, r.replaced) for r in found] == [
        (1, 0, 900_000, 900_000, 1, 0), (2, 0, 0, 0, 1, 0), (2, 1, 0, 0, 2, 1), (1, 0, 400_000, 400_000, 1, 0), (3, 0, 0, 400_000, 4, 2),
    ]
