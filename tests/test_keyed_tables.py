import random

from keelson.operators import changelog as cl
from keelson.streaming.runner import KeyedTable
from tests.test_employees import _changes, random_changes


def test_keyed_table_reads_only_the_last_merge_and_later_batches(spark, tmp_dir):
    table, rng, now, states = KeyedTable(f"{tmp_dir}/table", "k", merge_every=3), random.Random(5), {}, []
    assert table.read(spark) is None
    for batch in range(8):
        states.append(dict(now))
        rows = {f"k{rng.randrange(12)}": rng.choice([None, batch]) for _ in range(4)}
        # A batch that failed after its rows were written is replayed, merge included.
        for _ in range(2 if batch in (3, 4, 6) else 1):
            table.write(spark.createDataFrame([*rows.items()], "k string, v int").coalesce(1), batch)
        now.update(rows)
        assert {r.k: r.v for r in table.read(spark).collect()} == now
    assert {r.k: r.v for r in table.read(spark, before=7).collect()} == states[7]
    assert {r.k: r.v for r in table.read(spark, before=6).collect()} == states[6]
    opened = table.read(spark).inputFiles()
    assert opened and all("merged/batch_id=6" in f or "since=6" in f for f in opened)


def test_signed_changes_of_parts_add_up_to_the_current_table(spark):
    rows, saved, live = random_changes(11, n=120), None, {}
    everything = sorted(map(tuple, cl.signed_changes(_changes(spark, rows)).collect()), key=str)
    found = []
    for start in range(0, 120, 40):
        # The last records of the part before arrive again.
        part = _changes(spark, rows[max(start - 10, 0) : start + 40])
        signed, newest = cl.signed_changes_since(saved, part)
        found += map(tuple, signed.collect())
        live.update({r.emp_id: r for r in newest.collect()})
        saved = spark.createDataFrame([*live.values()], newest.schema)
    assert sorted(found, key=str) == everything
    assert {e for e, r in live.items() if r.value} == {r.emp_id for r in cl.current_rows(_changes(spark, rows)).collect()}
