"""Small hand-built cases for each rule of the operators and the sync tick."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tests.helpers import bag
from tidemark.operators.joins import dictionary_join, enrich, hot_keys, salted_join
from tidemark.operators.projections import assign_ids, rekey, restamp, shift_column, stamp_constant
from tidemark.operators.ranking import kth_largest, positions, sliding_max, top_k
from tidemark.operators.sets import shifted_copies, union_distinct
from tidemark.plans.ring import CommitLog, SnapshotRing
from tidemark.plans.sync import rewind_cursor, run_tick
from tidemark.sources import staged
from tidemark.sources.warehouse import drop_table, rename_table

MINI_SCHEMA = StructType(
    [
        StructField("productid", IntegerType()),
        StructField("sourceid", IntegerType()),
        StructField("deviceproductoffset", LongType()),
        StructField("age", IntegerType()),
        StructField("lastsessiontime", LongType()),
    ]
)
MINI_COLUMNS = MINI_SCHEMA.fieldNames()


def mini_ring(spark, slots=10):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ring = SnapshotRing(spark, f"{work}/ring", MINI_COLUMNS, MINI_SCHEMA, slots)
    return ring, CommitLog(spark, f"{work}/log")


def source(spark, rows):
    schema = StructType(MINI_SCHEMA.fields + [StructField("process_time", LongType())])
    return spark.createDataFrame(rows, schema)


def test_upsert_rules_with_mark_100(spark):
    ring, log = mini_ring(spark)
    old = spark.createDataFrame(
        [
            (1, 1, 10, 20, 50), (1, 1, 11, 30, 60), (1, 1, 12, 40, 70),
            (1, 1, 13, 50, 80), (None, 1, 14, 60, 90),
        ],
        MINI_SCHEMA,
    )
    ring.write_slot(old, 1)
    log.append(1, 100)
    src = source(
        spark,
        [
            (1, 1, 10, 20, 50, 1), (1, 1, 11, None, 100, 2), (1, 1, 13, 51, 99, 3),
            (None, 1, 14, 61, 110, 4), (1, 2, 10, 25, 120, 5), (1, 2, 10, 25, 120, 5),
        ],
    )
    result = run_tick(spark, src, ring, log)
    assert result.wrote and result.new.slot == 2 and result.new.mark == 5
    got = bag(ring.read_slot(2).select(*MINI_COLUMNS).collect())
    assert got == bag(
        [
            (1, 1, 10, 20, 50), (1, 1, 11, None, 100), (1, 1, 12, 40, 70),
            (1, 1, 13, 50, 80), (None, 1, 14, 60, 90), (None, 1, 14, 61, 110),
            (1, 2, 10, 25, 120),
        ]
    )


def test_ring_wraps_after_ten_ticks(spark):
    ring, log = mini_ring(spark)
    src = source(spark, [(1, 1, 1, 1, 5, 7)])
    slots = [run_tick(spark, src, ring, log, materialize_delta=False).new.slot for _ in range(11)]
    assert slots == [2, 3, 4, 5, 6, 7, 8, 9, 0, 1, 2]
    commits = log.read().orderBy("seq").collect()
    assert [r["seq"] for r in commits] == list(range(1, 12))


def test_empty_source_writes_nothing(spark):
    ring, log = mini_ring(spark)
    result = run_tick(spark, source(spark, []), ring, log)
    assert not result.wrote
    assert log.read().count() == 0
    assert not log.latest().committed


def test_empty_delta_copies_snapshot(spark):
    ring, log = mini_ring(spark)
    ring.write_slot(spark.createDataFrame([(1, 1, 1, 3, 10)], MINI_SCHEMA), 4)
    log.append(4, 1000)
    result = run_tick(spark, source(spark, [(1, 1, 1, 9, 20, 2000)]), ring, log)
    assert result.new.slot == 5 and result.new.mark == 2000
    assert bag(ring.read_slot(5).select(*MINI_COLUMNS).collect()) == bag([(1, 1, 1, 3, 10)])


def test_null_process_time_keeps_mark(spark):
    ring, log = mini_ring(spark)
    log.append(1, 40)
    ring.write_slot(spark.createDataFrame([], MINI_SCHEMA), 1)
    result = run_tick(spark, source(spark, [(1, 1, 1, 1, 50, None)]), ring, log)
    assert result.new.mark == 40


def test_missing_old_slot_fails_once_committed(spark):
    ring, log = mini_ring(spark)
    log.append(6, 1)
    with pytest.raises(Exception):
        run_tick(spark, source(spark, [(1, 1, 1, 1, 5, 7)]), ring, log)


def test_replayed_batch_is_skipped(spark):
    ring, log = mini_ring(spark)
    src = source(spark, [(1, 1, 1, 1, 5, 7)])
    first = run_tick(spark, src, ring, log, batch_id=0)
    again = run_tick(spark, src, ring, log, batch_id=0)
    assert first.wrote and not again.wrote
    assert log.read().count() == 1


def test_tick_interrupted_before_commit_is_overwritten(spark):
    ring, log = mini_ring(spark)
    ring.write_slot(spark.createDataFrame([(9, 9, 9, 9, 9)], MINI_SCHEMA), 2)
    # A tick that wrote slot 2 but died before committing leaves no trace.
    assert not log.latest().committed
    run_tick(spark, source(spark, [(1, 1, 1, 1, 5, 7)]), ring, log)
    assert bag(ring.read_slot(2).select(*MINI_COLUMNS).collect()) == bag([(1, 1, 1, 1, 5)])


def test_rewind_appends_row_and_rejects_bad_slot(spark):
    _, log = mini_ring(spark)
    log.append(3, 500)
    with pytest.raises(ValueError):
        rewind_cursor(log, 10, 1)
    assert log.read().count() == 1
    rewind_cursor(log, 7, 100)
    top = log.latest()
    assert (top.seq, top.slot, top.mark) == (2, 7, 100)
    assert log.read().where("note = 'rewind'").count() == 1


def test_enrich_fans_out_and_keeps_unmatched(spark):
    events = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (None, "d")], "offset long, e string"
    )
    profiles = spark.createDataFrame(
        [(1, 10), (2, 20), (2, 21), (None, 99)], "offset long, attr int"
    )
    got = bag(enrich(events, profiles, ["attr"]).collect())
    assert got == bag([(1, "a", 10), (2, "b", 20), (2, "b", 21), (3, "c", None), (None, "d", None)])


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .otherwise(F.col("id") % 50)
        .cast("long")
        .alias("offset"),
        F.col("id").alias("e"),
    )
    small = spark.createDataFrame([(7, 1), (7, 2), (3, 3), (None, 4)], "offset long, attr int")
    hot = hot_keys(big, ["offset"], rows_per_task=500)
    assert hot is not None and [r["offset"] for r in hot.collect()] == [7]
    salted = salted_join(big, small, ["offset"], "left", hot)
    plain = big.join(small, ["offset"], "left")
    assert bag(salted.collect()) == bag(plain.select(*salted.columns).collect())


def test_dictionary_join_keeps_every_match(spark):
    docs = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "_td_brand int")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert bag(dictionary_join(docs, ids, "_td_brand").collect()) == bag([(1, 1), (1, 1), (2, 2)])


def test_stamp_constant_moves_column_last(spark):
    df = spark.createDataFrame([(7, "x")], "p_id int, a string")
    out = stamp_constant(df, "p_id", 1)
    assert out.columns == ["a", "p_id"] and out.collect()[0] == ("x", 1)
    assert stamp_constant(df.drop("p_id"), "p_id", 1).columns == ["a", "p_id"]


def test_shift_and_restamp_in_place(spark):
    df = spark.createDataFrame(
        [(5, 20260301, 11), (None, 20260302, 12)], "prov int, day int, starttime long"
    )
    out = restamp(shift_column(df, "prov", 2), "day", 1)
    assert out.columns == ["prov", "day", "starttime"]
    assert bag(out.collect()) == bag([(7, 1, 11), (None, 1, 12)])


def test_rekey_moves_key_last(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "productid int, x string")
    out = rekey(df, "productid", 1)
    assert out.columns == ["x", "productid"] and bag(out.collect()) == bag([("a", 2), ("b", None)])


def test_ids_unique_above_base(spark):
    df = spark.range(0, 11).repartition(3)
    out = assign_ids(df, base=100).collect()
    ids = [r["id"] for r in out]
    assert len(set(ids)) == 11 and min(ids) > 100


def test_shifted_copies(spark):
    df = spark.createDataFrame([(1, "a")], "productid int, x string")
    out = shifted_copies(df, "productid", 5, 10)
    assert sorted(r["productid"] for r in out.collect()) == [11, 21, 31, 41, 51]
    assert shifted_copies(df, "productid", 0, 10).count() == 0


def test_union_distinct_collapses_copies(spark):
    a = spark.createDataFrame([(1, None), (1, None)], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    assert bag(union_distinct(a, b).collect()) == bag([(1, None), (2, "x")])


def test_skip_bad_conversion(spark):
    target = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    rows = [
        ("f", 1, "3", "a"), ("f", 2, "x", "b"), ("f", 3, None, None), ("f", 4, " +12\t", "c"),
        ("f", 5, "3.5", "d"), ("f", 6, "1e3", "e"), ("f", 7, "９", "g"), ("f", 8, "", "h"),
        ("f", 9, "99999999999", "i"), ("f", 10, "-7", " j "),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, n string, s string")
    converted = staged.convert(df, target, ["source_file", "line_no"])
    good = bag(staged.good_rows(converted, target).collect())
    assert good == bag([(3, "a"), (None, None), (12, "c"), (-7, " j ")])
    bad = bag(staged.rejected_values(converted, ["source_file", "line_no"]).collect())
    assert bad == bag(
        [("f", 2, "n", "x"), ("f", 5, "n", "3.5"), ("f", 6, "n", "1e3"), ("f", 7, "n", "９"),
         ("f", 8, "n", ""), ("f", 9, "n", "99999999999")]
    )


def test_rename_and_drop_missing_table_are_noops(spark):
    assert rename_table(spark, "no_such_table_here", "other_name") is False
    assert drop_table(spark, "no_such_table_here") is False


def test_sliding_max_true_maximum(spark):
    df = spark.createDataFrame(
        [(1, 1, 7), (1, 2, 2), (1, 3, 4), (2, 1, 5)], "g long, t long, v long"
    )
    out = sliding_max(df, ["g"], [F.col("t")], "v", 2, out="m")
    assert bag(out.collect()) == bag([(1, 2, 7), (1, 3, 4)])


@pytest.mark.parametrize("split_rows", [1, 150, 10_000])
def test_sliding_max_across_blocks_and_partitions(spark, split_rows):
    import random

    rnd = random.Random(5)
    rows = [
        (rnd.choice([1, 1, 1, 2, 3]), rnd.randint(0, 40), rnd.randint(-5, 50))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "g long, t long, v long").repartition(7)
    k = 4
    out = sliding_max(
        df, ["g"], [F.col("t"), F.col("v")], "v", k, out="m", block_rows=5, split_rows=split_rows
    )
    want = []
    for g in {r[0] for r in rows}:
        vals = [v for _, _, v in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))]
        for i in range(k - 1, len(vals)):
            want.append((g, i + 1, max(vals[i - k + 1 : i + 1])))
    assert bag(out.collect()) == bag(want)


def test_positions_are_dense_per_group(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("t")
    )
    out = positions(df.repartition(9), ["g"], [F.col("t")])
    per = out.groupBy("g").agg(
        F.min("seq").alias("lo"),
        F.max("seq").alias("hi"),
        F.count("*").alias("n"),
        F.countDistinct("seq").alias("d"),
    ).collect()
    for r in per:
        assert r["lo"] == 1 and r["hi"] == r["n"] == r["d"] == 1000


def test_kth_largest_and_top_k(spark):
    vals = [4, 5, 8, 2, 3, 5, 10, 9, 4]
    df = spark.createDataFrame([(1, v) for v in vals] + [(2, 6), (2, 1)], "g int, v long")
    assert bag(kth_largest(df, ["g"], "v", 3).collect()) == bag([(1, 8), (2, 1)])
    assert bag(top_k(df, ["g"], "v", 3).collect()) == bag(
        [(1, 1, 10), (1, 2, 9), (1, 3, 8), (2, 1, 6), (2, 2, 1)]
    )


def test_running_kth_largest_per_batch(spark):
    from tidemark.streaming.kth import start_running_kth

    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    vals = [4, 5, 8, 2, 3, 5, 10, 9, 4]
    for i, v in enumerate(vals):
        one = spark.createDataFrame([(1, v)], "g int, v long").coalesce(1)
        one.write.parquet(f"{feed}/in/{i:03d}")
    stream = (
        spark.readStream.schema("g int, v long")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{feed}/in/*")
    )
    target = f"{feed}/out"
    q = start_running_kth(stream, "g", "v", 3, target, f"{feed}/ck")
    q.awaitTermination()
    emitted = spark.read.parquet(target).orderBy("batch").collect()
    assert [r["kth"] for r in emitted] == [4, 4, 4, 4, 4, 5, 5, 8, 8]


def test_enrich_salted_path_equals_broadcast_path(spark, small):
    from tidemark.plans import event_jobs as ev
    from tidemark.plans.loads import enrich_events

    events = ev._events(spark, small)
    profiles = ev._profiles(spark, small)
    broadcast = enrich_events(events, profiles)
    salted = enrich_events(events, profiles, broadcast_rows=0, task_rows=50)
    import io
    from contextlib import redirect_stdout

    text = io.StringIO()
    with redirect_stdout(text):
        salted.explain("formatted")
    assert "__salt" in text.getvalue()
    assert bag(salted.collect()) == bag(broadcast.collect())


def test_replace_table_twice_keeps_only_last(spark, small):
    from tidemark.session import scratch_path, unique_name
    from tidemark.sources.warehouse import replace_table

    name = unique_name("t")
    path = scratch_path(spark, name)
    df = spark.read.parquet(f"{small}/event_docs.parquet")
    replace_table(df, name, path, "zstd", ["starttime_day"])
    replace_table(df.limit(5), name, path, "zstd", ["starttime_day"])
    assert spark.table(name).count() == 5


def test_ring_over_base_table_copies_nothing(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = spark.createDataFrame(
        [(1, 1, 1, 5, 10, 2), (1, 1, 2, 6, 20, 3), (1, 1, 3, 7, 30, 3)],
        StructType(MINI_SCHEMA.fields + [StructField("partitionid", IntegerType())]),
    )
    ring = SnapshotRing(spark, f"{work}/ring", MINI_COLUMNS, MINI_SCHEMA, base=base)
    history = spark.createDataFrame([(1, 2, 1), (2, 3, 15)], "seq long, slot int, mark long")
    log = CommitLog(spark, f"{work}/log", history=history)
    assert log.latest().seq == 2 and log.latest().slot == 3
    assert ring.read_slot(3).count() == 2 and ring.written_slots() == []
    result = run_tick(spark, source(spark, [(1, 1, 3, 9, 40, 50)]), ring, log)
    assert result.new.slot == 4 and ring.written_slots() == [4]
    assert bag(ring.read_slot(4).select(*MINI_COLUMNS).collect()) == bag(
        [(1, 1, 2, 6, 20), (1, 1, 3, 9, 40)]
    )
    everything = ring.read_all().groupBy("partitionid").count().collect()
    assert {r["partitionid"]: r["count"] for r in everything} == {2: 1, 3: 2, 4: 2}
    assert [r["seq"] for r in log.read().orderBy("seq").collect()] == [1, 2, 3]


def test_overwrite_partition_keeps_the_others(spark):
    from tidemark.session import scratch_path, unique_name
    from tidemark.sources.warehouse import overwrite_partition, read_partition, replace_table

    name = unique_name("parts")
    rows = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "v int, p int")
    replace_table(rows, name, scratch_path(spark, name), partition_by=["p"])
    overwrite_partition(spark, spark.createDataFrame([(9,)], "v int"), name, "p", 0)
    assert bag(read_partition(spark, name, "p", 0).collect()) == bag([(9, 0)])
    assert bag(read_partition(spark, name, "p", 1).collect()) == bag([(3, 1)])


def test_unknown_kind_is_rejected_before_any_write(spark):
    from tidemark.plans.loads import run_warehouse_load
    from tidemark.session import scratch_path
    from tidemark.sources.documents import DocumentStore

    root = scratch_path(spark, "docs")
    store = DocumentStore(spark, root=root)
    docs = spark.createDataFrame([(1,)], "_td_brand int")
    with pytest.raises(ValueError):
        ids = spark.createDataFrame([(1,)], "id int")
        run_warehouse_load(store, docs, ids, "visit", "t", "brands")
    assert not os.path.exists(root)


def test_periodic_trigger_resumes_after_restart(spark):
    from tidemark.streaming.periodic import run_once

    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen = []
    run_once(spark, seen.append, ck)
    run_once(spark, seen.append, ck)
    assert seen == [0, 1]


def test_slot_without_rows_in_base_is_empty(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = spark.createDataFrame(
        [(1, 1, 1, 5, 10, 2)],
        StructType(MINI_SCHEMA.fields + [StructField("partitionid", IntegerType())]),
    )
    ring = SnapshotRing(spark, f"{work}/ring", MINI_COLUMNS, MINI_SCHEMA, base=base)
    history = spark.createDataFrame([(1, 7, 1)], "seq long, slot int, mark long")
    log = CommitLog(spark, f"{work}/log", history=history)
    assert ring.read_slot(7).count() == 0
    assert run_tick(spark, source(spark, [(1, 1, 1, 1, 5, 7)]), ring, log).new.slot == 8
    assert bag(ring.read_slot(8).select(*MINI_COLUMNS).collect()) == bag([(1, 1, 1, 1, 5)])


def test_commit_log_blocks(spark, monkeypatch):
    import tidemark.plans.ring as ring_module

    monkeypatch.setattr(ring_module, "COMMITS_PER_BLOCK", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history = spark.createDataFrame(
        [(s, s % 10, s * 10) for s in range(1, 8)], "seq long, slot int, mark long"
    )
    log = CommitLog(spark, f"{work}/log", history=history)
    assert log.latest().seq == 7
    for i in range(11):
        log.append(i % 10, 1000 + i, batch_id=i)
    top = log.latest()
    assert (top.seq, top.slot, top.mark) == (18, 0, 1010)
    assert log.has_batch(10) and not log.has_batch(99)
    assert log.read().count() == 18
    assert log.back(1).seq == 17 and log.back(30) is None
    blocks = sorted(os.listdir(f"{work}/log"))
    want = [f"block={b}" for b in sorted(range(2, 7), key=str)]
    assert [b for b in blocks if b.startswith("block=")] == want


def test_interleaved_ids_match_the_partition_formula(spark):
    from pyspark.sql import Row

    rows = [Row(v=i) for i in range(11)]
    # Partitions of 3, 4 and 4 rows.
    df = spark.createDataFrame(rows).coalesce(1)
    parts = df.rdd.zipWithIndex().map(lambda t: (0 if t[1] < 3 else 1 if t[1] < 7 else 2, t[0]))
    split = spark.createDataFrame(parts.partitionBy(3, lambda k: k).values())
    ids = sorted(r["id"] for r in assign_ids(split, base=100, interleaved=True).collect())
    assert ids == [101 + i for i in [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11]]


def test_ordered_preview_is_repeatable(spark):
    from tidemark.operators.projections import preview

    df = spark.range(0, 50).select((F.col("id") * 7 % 50).alias("a"), F.col("id").alias("b"))
    first = preview(df.repartition(5), ["a"], 3, order_by=["a"]).collect()
    assert [r["a"] for r in first] == [0, 1, 2]


def test_command_line_lists_every_job():
    from tidemark.__main__ import jobs

    names = set(jobs())
    assert {"sync_device_profiles", "enrich_event_documents", "stream_device_changes"} <= names
    assert len(names) >= 50


def test_fresh_trigger_does_not_match_old_batch_ids(spark):
    ring, log = mini_ring(spark)
    src = source(spark, [(1, 1, 1, 1, 5, 7)])
    assert run_tick(spark, src, ring, log, batch_id=0, trigger="a").wrote
    assert not run_tick(spark, src, ring, log, batch_id=0, trigger="a").wrote
    assert run_tick(spark, src, ring, log, batch_id=0, trigger="b").wrote
    assert log.read().count() == 2


def test_sync_keeps_ticking_on_its_period(spark):
    import time

    from tidemark.plans.sync import start_sync

    ring, log = mini_ring(spark)
    src = source(spark, [(1, 1, 1, 1, 5, 7)])
    query = start_sync(
        spark, lambda: src, ring, log, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        every_seconds=1, materialize_delta=False,
    )
    try:
        deadline = time.time() + 90
        while log.latest().seq < 3 and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    top = log.latest()
    assert top.seq >= 3 and top.slot == (1 + top.seq) % 10


def test_stream_task_functions_run_without_the_package(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tidemark.streaming.kth import partial_top_k

    blob = tmp_path / "fn.pkl"
    blob.write_bytes(cloudpickle.dumps(partial_top_k("g", "v", 2)))
    script = (
        "import importlib.util, pickle, pandas as pd;"
        "assert importlib.util.find_spec('tidemark') is None;"
        f"fn = pickle.loads(open({str(blob)!r}, 'rb').read());"
        "out = list(fn(iter([pd.DataFrame({'g': [1, 1, 1, 2], 'v': [5, 9, 7, 1]})])));"
        "print(sorted(out[0]['v'].tolist()))"
    )
    # A fresh interpreter in another folder, with no path to the package,
    # cannot import it.
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    others = [p for p in paths if not os.path.isdir(os.path.join(p, "tidemark"))]
    done = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": os.pathsep.join(others)},
        capture_output=True,
        text=True,
        check=True,
    )
    assert done.stdout.strip() == "[1, 7, 9]"


def test_next_tick_follows_a_rewind(spark):
    ring, log = mini_ring(spark)
    first = source(spark, [(1, 1, 1, 10, 50, 100), (1, 1, 2, 20, 60, 110)])
    run_tick(spark, first, ring, log)  # slot 2, mark 110
    later = source(spark, [(1, 1, 1, 11, 70, 200), (1, 1, 2, 21, 105, 210)])
    run_tick(spark, later, ring, log)  # slot 3, mark 210
    rewind_cursor(log, 2, 100)
    result = run_tick(spark, later, ring, log)
    # The tick starts from slot 2 with mark 100: it re-reads the row whose
    # session time is at or after 100 and keeps slot 2's row for the other key.
    assert result.old.slot == 2 and result.old.mark == 100 and result.new.slot == 3
    assert bag(ring.read_slot(3).select(*MINI_COLUMNS).collect()) == bag(
        [(1, 1, 1, 10, 50), (1, 1, 2, 21, 105)]
    )


def test_document_round_trip_keeps_every_value(spark):
    from tidemark.session import scratch_path
    from tidemark.sources.documents import DocumentStore

    schema = StructType(
        [
            StructField("offset", LongType()),
            StructField("label", StringType()),
            StructField("n", IntegerType()),
        ]
    )
    # Made-up values for the test: CJK text, a long string, nulls, a large id.
    rows = [
        (9_007_199_254_740_993, "登录 Login", None),
        (None, "x" * 5000, 3),
        (1, None, None),
        (2, "  Mixed Case \t", -7),
    ]
    df = spark.createDataFrame(rows, schema)
    store = DocumentStore(spark, root=scratch_path(spark, "docs"))
    store.append(df, "c")
    store.append(df, "c")
    assert bag(store.read("c", schema).collect()) == bag(rows + rows)
    store.overwrite(df.limit(1), "c")
    assert store.read("c", schema).count() == 1
    assert DocumentStore(spark, fmt="org.example.docs").location("events/doc") == "events/doc"


def test_text_collections_are_stored_compressed_in_short_files(spark):
    from tidemark.session import scratch_path
    from tidemark.sources.documents import DocumentStore

    def stored_bytes(store):
        files = spark.read.format("binaryFile").load(store.location("c")).select("length").collect()
        return len(files), sum(f.length for f in files)

    docs = spark.range(0, 5000, 1, 1).selectExpr("id AS offset", "'page_view' AS event", "CAST(NULL AS INT) AS brand")
    store = DocumentStore(spark, root=scratch_path(spark, "docs"))
    store.append(docs, "c")
    as_text = sum(len(row.value) + 1 for row in docs.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false')) AS value").collect())
    assert stored_bytes(store)[1] * 4 < as_text
    assert bag(store.read("c", docs.schema).collect()) == bag(docs.collect())
    own = DocumentStore(spark, root=scratch_path(spark, "docs"), options={"compression": "none", "maxRecordsPerFile": "2000"})
    own.append(docs, "c")
    assert stored_bytes(own) == (3, as_text)


def test_command_line_stores_a_result(spark, small, tmp_path):
    from tidemark.__main__ import main
    from tidemark.plans.event_jobs import kth_largest_duration

    out = str(tmp_path / "kth")
    assert main(["kth_largest_duration", "--tables", small, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert bag(stored.collect()) == bag(kth_largest_duration(spark, small).collect())
