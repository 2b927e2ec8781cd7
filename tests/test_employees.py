import datetime
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from keelson.operators import changelog as cl
from keelson.plans import employees as jobs
from keelson.streaming import employees as es
from tests.oracle import assert_same, duck

CASES = [
    ("current_employees", jobs.CURRENT_EMPLOYEES_SQL),
    ("current_employees_batch", jobs.CURRENT_EMPLOYEES_SQL),
    ("employee_signed_changes", jobs.EMPLOYEE_SIGNED_CHANGES_SQL),
    ("filter_employees_by_id", jobs.FILTER_EMPLOYEES_BY_ID_SQL),
    ("department_stats_stream", jobs.DEPARTMENT_STATS_STREAM_SQL),
    ("department_stats_table", jobs.DEPARTMENT_STATS_TABLE_SQL),
    ("department_stats_table_batch", jobs.DEPARTMENT_STATS_TABLE_SQL),
    ("people_per_age", jobs.PEOPLE_PER_AGE_SQL),
    ("query_department_state", jobs.QUERY_DEPARTMENT_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_employee_jobs_match_sql(spark, sf001, odd, name, sql):
    for d in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, d), duck(d, sql))


EMP = "emp_id string, value struct<name:string,department:string,salary:int,age:int>, partition int, offset long, arrival_time timestamp"


def _changes(spark, rows):
    return spark.createDataFrame([(k, v, 0, o, None) for k, v, o in rows], EMP)


def random_changes(seed, n=400, people=25):
    """Made-up changelog: employees join, move, change or lose their salary, and leave."""
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        salary = rng.choice([None, 100, 250, 700])
        value = (f"n{offset}", rng.choice(["mill", "yard", "Dock", None]), salary, rng.choice([None, 20, 41]))
        rows.append((f"p{rng.randrange(people)}", None if rng.random() < 0.15 else value, offset))
    return rows


def replayed(rows):
    """Department counts and totals of all records and of current employees, by replaying the
    rows; employees without a department or salary do not count."""
    every, now = {}, {}
    for who, value, _ in rows:
        now[who] = value
        if value:
            every.setdefault(value[1], []).append(value[2])
    current = {}
    for value in filter(None, now.values()):
        current.setdefault(value[1], []).append(value[2])
    paid = [{d: [x for x in v if x is not None] for d, v in found.items() if d is not None} for found in (every, current)]
    return [{d: (len(v), sum(v)) for d, v in found.items() if v} for found in paid]


def totals(df):
    return {r.department: (r.employee_count, r.total_salary) for r in df.collect()}


def test_department_totals_match_a_replay(spark):
    rows = random_changes(1)
    every, current = replayed(rows)
    df = _changes(spark, rows + rows[::7])
    assert totals(cl.stream_group_stats(df)) == every
    assert totals(cl.group_stats(cl.current_rows(df))) == current


def test_department_totals_survive_null_salaries_over_batches(spark, tmp_dir):
    """Salaries go missing and come back over four runs of the resumed job."""
    rows, src, work = random_changes(2), f"{tmp_dir}/src", f"{tmp_dir}/work"
    for part in range(4):
        _changes(spark, rows[part * 100 : part * 100 + 100]).write.parquet(f"{src}/part={part}")
        out = es.department_stats_table_stream(spark, src, work)
        current = replayed(rows[: part * 100 + 100])[1]
        assert totals(out) == current
    assert totals(es.query_department_state(spark, work)) == current
    assert set(totals(es.query_department_state(spark, work, "mill"))) <= {"mill"}


def announced(rows, wait=datetime.timedelta(minutes=5)):
    """Waits of each employee, replayed update by update."""
    open_waits, out = {}, set()
    for r in sorted(rows, key=lambda r: (r.arrival_time, r.offset, r.partition)):
        if r.emp_id in open_waits and r.arrival_time >= open_waits[r.emp_id][1]:
            out.add(open_waits.pop(r.emp_id))
        until = open_waits[r.emp_id][1] if r.emp_id in open_waits else r.arrival_time + wait
        value = (None,) * 4 if r.value is None else tuple(r.value)
        open_waits[r.emp_id] = (r.emp_id, until, r.offset, r.value is None, *value)
    return out | {*open_waits.values()}


def test_throttled_updates_match_a_replay_across_restarts(spark, odd, tmp_dir):
    changes = spark.read.parquet(f"{odd}/employee_changes.parquet")
    # Updates are moved close together, so that waits hold several of them.
    start = datetime.datetime(2026, 3, 2)
    changes = changes.withColumn("arrival_time", F.lit(start) + F.make_dt_interval(secs=(F.col("offset") * 0.07).cast("decimal(18,6)")))
    rows = changes.dropDuplicates(["partition", "offset"]).collect()
    assert len(announced(rows)) < len(rows)
    middle = sorted(r.arrival_time for r in rows)[len(rows) // 2]
    for k, part in enumerate([F.col("arrival_time") < middle, F.col("arrival_time") >= middle]):
        changes.where(part).write.parquet(f"{tmp_dir}/src/b={k}")
        found = es.throttled_updates(spark, f"{tmp_dir}/src", f"{tmp_dir}/work")
        so_far = [r for r in rows if k or r.arrival_time < middle]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(announced(so_far), key=str)


def test_an_update_in_a_running_wait_sets_no_other_timer():
    saved, timers = [(300_000, 1, True, None, None, None, None)], []
    updates = es.HeldUpdates(300_000)
    updates.state = SimpleNamespace(exists=lambda: True, get=lambda: saved[-1], update=saved.append)
    updates.handle = SimpleNamespace(registerTimer=timers.append)
    row = Row(arrived=299_999, offset=2, partition=0, value=None)
    assert list(updates.handleInputRows(("E-1",), iter([row]), None)) == []
    assert saved[-1][:2] == (300_000, 2) and timers == []
    found = list(updates.handleInputRows(("E-1",), iter([Row(arrived=300_000, offset=3, partition=0, value=None)]), None))
    assert [(r.emp_id, r.announced_at, r.offset) for r in found] == [("E-1", 300_000, 2)]
    assert saved[-1][:2] == (600_000, 3) and timers == [600_000]


def test_throttled_updates_of_the_whole_changelog(spark, odd):
    rows = spark.read.parquet(f"{odd}/employee_changes.parquet").dropDuplicates(["partition", "offset"]).collect()
    assert {tuple(r) for r in jobs.throttle_employee_updates(spark, odd).collect()} == announced(rows)


def test_streaming_signed_rows_match_sql(spark, odd, tmp_dir):
    from keelson.streaming import runner

    work = f"{tmp_dir}/signed-stream"
    es.signed_change_stream(spark, f"{odd}/employee_changes.parquet", work)
    assert_same(runner.read_appended(spark, f"{work}/signed"), duck(odd, jobs.EMPLOYEE_SIGNED_CHANGES_SQL))


def test_department_flows_match_a_replay(spark):
    rows = random_changes(7)
    moves, now = [], {}
    for who, value, _ in rows:
        here, there = now.get(who), value and value[1]
        if here != there:
            moves.append((here, there))
        now[who] = there
    expected = {d: (sum(b == d for _, b in moves), sum(a == d for a, _ in moves)) for d in ("mill", "yard", "Dock")}
    found = cl.department_flows(_changes(spark, rows + rows[::5])).collect()
    assert {r.department: (r.arrivals, r.departures) for r in found} == expected
    assert all(r.net_change == r.arrivals - r.departures for r in found)
