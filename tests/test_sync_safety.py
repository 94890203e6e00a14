"""The sync cursor under rewinds, adopted logs and replayed batches."""

from __future__ import annotations

import glob
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tests.helpers import bag
from tests.test_golden import MINI_COLUMNS, MINI_SCHEMA, mini_ring, source
from tidemark.functions import strict_integer
from tidemark.operators.joins import salted_join
from tidemark.plans import ring as ring_module
from tidemark.plans.replay import DAY_MS, replay_by_day
from tidemark.plans.ring import CommitLog, SnapshotRing
from tidemark.plans.sync import refresh_with_statement, rewind_cursor, run_tick
from tidemark.session import scratch_path, shared_dir


def meddle(ring, log, slot, mark):
    """Let an operator rewind after the ring's next write, before its commit."""
    write = ring.write_version

    def write_and_rewind(*args):
        folder = write(*args)
        ring.write_version = write
        rewind_cursor(log, slot, mark)
        return folder

    ring.write_version = write_and_rewind


@pytest.mark.parametrize("slot", [2, 4])
def test_a_rewind_during_a_tick_wins(spark, slot):
    ring, log = mini_ring(spark)
    for age in (1, 2):  # slots 2 and 3; the next tick writes slot 4
        run_tick(spark, source(spark, [(1, 1, 1, age, 50, 100)]), ring, log)
    ring.write_slot(spark.createDataFrame([], MINI_SCHEMA), 4)
    rows = source(spark, [(1, 1, 2, 10, 50, 100)])
    meddle(ring, log, slot, 40)
    lost = run_tick(spark, rows, ring, log)
    assert not lost.wrote and lost.new is None
    assert (log.latest().seq, log.latest().slot, log.latest().mark) == (3, slot, 40)
    won = run_tick(spark, rows, ring, log)
    assert (won.old.slot, won.old.mark, won.new.slot) == (slot, 40, slot + 1)
    assert (1, 1, 2, 10, 50) in {tuple(r)[:5] for r in ring.read_slot(won.new.slot).collect()}


def test_every_slot_can_be_rewound_to(spark):
    _, log = mini_ring(spark)
    log.append(2, 100)
    assert [rewind_cursor(log, slot, 1).slot for slot in range(10)] == list(range(10))


def test_a_rewind_during_a_statement_wins(spark):
    ring, log = mini_ring(spark)
    run_tick(spark, source(spark, [(1, 1, 1, 10, 50, 100)]), ring, log)
    statement = f"SELECT {', '.join(MINI_COLUMNS)} FROM device_profiles WHERE lastsessiontime >= :mark"
    rows = source(spark, [(1, 1, 2, 20, 60, 160)])
    meddle(ring, log, 2, 55)
    assert not refresh_with_statement(spark, statement, rows, ring, log).wrote
    assert (log.latest().slot, log.latest().mark) == (2, 55)
    assert refresh_with_statement(spark, statement, rows, ring, log).new.slot == 3


def test_only_one_of_two_writers_gets_a_number(spark):
    _, log = mini_ring(spark)
    cursor = log.append(1, 10)
    rows = [[(cursor.seq + 1, slot, 0, None, None, None)] for slot in range(6)]
    with ThreadPoolExecutor(6) as writers:
        won = list(writers.map(log.append_rows, rows))
    assert sum(won) == 1
    assert log.latest().slot == won.index(True) and log.read().count() == 2


def test_versions_and_deltas_of_a_run_do_not_pile_up(spark):
    ring, log = mini_ring(spark, slots=3)
    deltas = glob.glob(f"{shared_dir(spark)}/tidemark/sync_delta_*")
    for age in range(7):
        run_tick(spark, source(spark, [(1, 1, 1, age, 100, 100)]), ring, log)
    assert len(glob.glob(f"{ring.path}/_versions/*/partitionid=*")) == 3
    assert glob.glob(f"{shared_dir(spark)}/tidemark/sync_delta_*") == deltas
    again = SnapshotRing(spark, ring.path, MINI_COLUMNS, MINI_SCHEMA, 3, log=CommitLog(spark, log.path))
    assert {r.age for r in again.read_all().collect()} == {4, 5, 6}


def test_a_replay_that_empties_a_slot_leaves_it_empty(spark):
    work = scratch_path(spark, "replay")
    base = spark.createDataFrame([(1, 1, 1, 5, 10, 4)], StructType(MINI_SCHEMA.fields + [StructField("partitionid", IntegerType())]))
    log = CommitLog(spark, f"{work}/log", history=spark.createDataFrame([(1, 3, 1)], "seq long, slot int, mark long"))
    ring = SnapshotRing(spark, f"{work}/ring", MINI_COLUMNS, MINI_SCHEMA, base=base)
    feed = source(spark, [(1, 1, 1, 10, None, 20 * DAY_MS)]).withColumn("at", F.lit(0))
    assert replay_by_day(spark, feed, ring, log, ["at"]) == 4
    assert ring.read_slot(4).count() == 0


def test_an_adopted_log_keeps_its_cursor(spark):
    _, log = mini_ring(spark)
    log.adopt(spark.createDataFrame([(2500, 4, 77)], "seq long, slot int, mark long"))
    assert (log.latest().seq, log.latest().slot, log.latest().mark) == (2500, 4, 77)
    assert log.append(5, 80).seq == 2501


def test_an_old_replayed_batch_is_recognised(spark, monkeypatch):
    monkeypatch.setattr(ring_module, "COMMITS_PER_BLOCK", 2)
    _, log = mini_ring(spark)
    log.append(1, 10, note="a", batch_id=3)
    for slot in range(2, 9):
        log.append(slot, 10 * slot)
    assert log.has_batch(3, "a")
    assert not log.has_batch(4, "a")
    assert not log.has_batch(3, "b")


def test_refresh_statement_sees_plain_table_names(spark):
    ring, log = mini_ring(spark)
    run_tick(spark, source(spark, [(1, 1, 1, 10, 50, 100)]), ring, log)
    columns = ", ".join(MINI_COLUMNS)
    statement = (
        f"SELECT {columns} FROM device_profiles WHERE lastsessiontime >= :mark"
        f" UNION SELECT {columns} FROM device_snapshots WHERE partitionid = :old_slot"
    )
    later = source(spark, [(1, 1, 2, 20, 150, 160)])
    refresh_with_statement(spark, statement, later, ring, log, batch_id=0, trigger="t")
    again = refresh_with_statement(spark, statement, later, ring, log, batch_id=0, trigger="t")
    assert again.new is None
    got = ring.read_slot(log.latest().slot).select(*MINI_COLUMNS)
    assert bag(got.collect()) == bag([(1, 1, 1, 10, 50), (1, 1, 2, 20, 150)])


def test_replay_lets_first_day_rows_in_on_the_second_day(spark):
    ring, log = mini_ring(spark)
    kept = (1, 1, 9, 90, 1)
    ring.write_slot(spark.createDataFrame([kept], MINI_SCHEMA), 1)
    log.append(1, 90 * DAY_MS)
    day = 20 * DAY_MS
    feed = source(spark, [(1, 1, 1, 10, day, day), (1, 1, 2, 20, 5, day + DAY_MS)])
    replay_by_day(spark, feed.withColumn("at", F.lit(0)), ring, log, ["at"])
    got = ring.read_slot(log.latest().slot).select(*MINI_COLUMNS)
    assert bag(got.collect()) == bag([kept, (1, 1, 1, 10, day)])


def test_strict_integers_refuse_other_line_ends(spark):
    texts = ["12", "12\n", "12\u0085", "12 ", "12 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(strict_integer("t", IntegerType())).collect()]
    assert got == [12, 12, None, None, None]


def test_null_keys_are_spread_over_tasks(spark):
    big = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"), "id")
    small = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(big, small, ["k"], "left", None)
        tasks = joined.where("k IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 4 and sum(r["count"] for r in tasks) == 2000
        assert joined.where("v = 2 * k").count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
