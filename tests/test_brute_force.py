"""Jobs without a SQL statement, checked against plain Python versions,
exact round trips or the laws their results must obey."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.plans import event_jobs as ev
from tidemark.plans import profile_jobs as pr
from tidemark.plans import snapshot_jobs as sn
from tidemark.plans.replay import DAY_MS, DAY_OFFSET_MS
from tidemark.plans.sync import run_tick
from tidemark.schemas import DEVICE_COLUMNS, DEVICE_KEY, DEVICE_SOURCE_COLUMNS
from tidemark.session import scratch_path
from tidemark.streaming import stream_jobs as st


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _latest_by_key(rows, rank):
    best = {}
    for i, r in enumerate(rows):
        k = tuple(r[c] for c in DEVICE_KEY)
        if k not in best or rank(r, i) > rank(*best[k]):
            best[k] = (r, i)
    return [r for r, _ in best.values()]


def _change_rank(r, i):
    lst = r["lastsessiontime"]
    return (r["process_time"], (0, 0) if lst is None else (1, lst), i)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_latest_device_state(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = _latest_by_key(_table(folder, "device_changes"), _change_rank)
    got = sn.latest_device_state(spark, folder)
    assert got.columns == DEVICE_SOURCE_COLUMNS
    assert bag(got.collect()) == bag([tuple(r[c] for c in DEVICE_SOURCE_COLUMNS) for r in want])


def _start_slot(folder):
    commits = _table(folder, "sync_commits")
    top = max(commits, key=lambda r: r["seq"])
    rows = [r for r in _table(folder, "device_snapshots") if r["partitionid"] == top["slot"]]
    return top, rows


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_stream_device_changes(spark, request, scale):
    folder = request.getfixturevalue(scale)
    top, start = _start_slot(folder)
    winners = _latest_by_key(_table(folder, "device_changes"), _change_rank)
    keys = {tuple(r[c] for c in DEVICE_KEY) for r in winners}
    want = {tuple(r[c] for c in DEVICE_COLUMNS) for r in winners}
    want |= {
        tuple(r[c] for c in DEVICE_COLUMNS)
        for r in start
        if tuple(r[c] for c in DEVICE_KEY) not in keys
    }
    got = st.stream_device_changes(spark, folder)
    assert got.columns == DEVICE_COLUMNS
    assert bag(got.collect()) == bag(want)


def _replay_by_ticks(spark, folder):
    """The replay as the plain loop: one real tick per day."""
    changes = _table(folder, "device_changes")

    def day(ms):
        return (ms + DAY_OFFSET_MS) // DAY_MS

    stamps = [day(r["process_time"]) for r in changes]
    days = range(min(stamps), max(stamps) + 1)
    tables = sn.DeviceTables(spark, folder)
    ring, log = sn.writable_ring(spark, tables)
    indexed = [dict(r, __i=i) for i, r in enumerate(changes)]
    for d in days:
        end = (d + 1) * DAY_MS - DAY_OFFSET_MS
        seen = [r for r in indexed if r["process_time"] < end]
        best = {}
        for r in seen:
            k = tuple(r[c] for c in DEVICE_KEY)
            rank = (r["process_time"], r["__i"])
            if k not in best or rank > (best[k]["process_time"], best[k]["__i"]):
                best[k] = r
        rows = [tuple(r[c] for c in DEVICE_SOURCE_COLUMNS) for r in best.values()]
        src = spark.createDataFrame(rows, tables.profiles().schema)
        run_tick(spark, src, ring, log, materialize_delta=False)
    return ring.read_slot(log.latest().slot), log


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_replay_by_day_equals_tick_loop(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want, want_log = _replay_by_ticks(spark, folder)
    got = sn.replay_changes_by_day(spark, folder)
    assert bag(got.collect()) == bag(want.collect())
    # The commit rows agree too: one per day, same slots and marks.
    from tidemark.functions import table_order
    from tidemark.plans.replay import replay_by_day

    tables = sn.DeviceTables(spark, folder)
    ring, log = sn.writable_ring(spark, tables)
    changes = tables.changes().select(*DEVICE_SOURCE_COLUMNS, *table_order())
    replay_by_day(spark, changes, ring, log, ["__file_time", "__file_path", "__row_index"])
    cols = ["seq", "slot", "mark"]
    assert bag(log.read().select(*cols).collect()) == bag(want_log.read().select(*cols).collect())


def test_index_rows_laws(spark, small):
    out = ev.index_rows(spark, small)
    events = spark.read.parquet(f"{small}/event_docs.parquet")
    assert out.columns == ["id"] + events.columns
    stats = out.agg(
        F.count("*").alias("n"), F.countDistinct("id").alias("d"), F.min("id").alias("lo")
    ).first()
    assert stats["n"] == stats["d"] == events.count() and stats["lo"] > 0
    assert bag(out.drop("id").collect()) == bag(events.collect())


def test_range_layout_files_are_sorted_and_disjoint(spark, small):
    from tidemark.plans.layout import write_range_layout

    path = scratch_path(spark, "range_test")
    src = spark.read.parquet(f"{small}/device_profiles.parquet")
    write_range_layout(src, path, DEVICE_KEY, 16)
    files = sorted(glob.glob(os.path.join(path, "*.parquet")))
    assert 1 <= len(files) <= 16
    ranges = []
    total = 0
    for f in files:
        stored = pq.read_table(f, columns=DEVICE_KEY).to_pylist()
        keys = [tuple(r[c] for c in DEVICE_KEY) for r in stored]
        total += len(keys)
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi < b_lo
    assert total == src.count()


def test_compacted_slots_are_sorted(spark, small):
    out = sn.compact_snapshot_table(spark, small)
    assert out.count() == spark.read.parquet(f"{small}/device_snapshots.parquet").count()
    files = out.inputFiles()
    assert files
    for f in files:
        rows = pq.read_table(f.replace("file:", ""), columns=DEVICE_KEY).to_pylist()
        keys = [tuple((r[c] is not None, r[c] or 0) for c in DEVICE_KEY) for r in rows]
        assert keys == sorted(keys)


def test_preview_rows_law(spark, small):
    out = pr.preview_rows(spark, small)
    rows = out.collect()
    assert out.columns == ["_td_brand", "accountid", "personcity"] and len(rows) == 10
    source = bag(spark.read.parquet(f"{small}/account_docs.parquet").select(*out.columns).collect())
    assert not (bag(rows) - source)


def test_rewind_appends_one_row(spark, small):
    out = sn.rewind_sync_cursor(spark, small)
    commits = spark.read.parquet(f"{small}/sync_commits.parquet")
    assert out.count() == commits.count() + 1
    top = commits.orderBy(F.desc("seq")).first()
    new = out.orderBy(F.desc("seq")).first()
    assert (new["seq"], new["slot"], new["mark"], new["note"]) == (
        top["seq"] + 1, 3, top["mark"] - 86_400_000, "rewind"
    )
    kept = out.where(F.col("seq") <= top["seq"]).select("seq", "slot", "mark", "note")
    assert bag(kept.collect()) == bag(commits.select("seq", "slot", "mark", "note").collect())


def test_keyed_insert_inserts_nothing_on_violation(spark, small):
    from tidemark.plans.layout import create_hash_table, insert_keyed
    from tidemark.schemas import ACCOUNT_DOC_SCHEMA, PROFILE_KEY
    from tidemark.session import unique_name

    name = unique_name("keyed")
    create_hash_table(
        spark, name, ACCOUNT_DOC_SCHEMA, scratch_path(spark, name), PROFILE_KEY,
        ("productid", 4), ("offset", 8),
    )
    profiles = spark.read.parquet(f"{small}/account_docs.parquet")
    assert insert_keyed(spark, profiles, name).count() > 0
    assert spark.table(name).count() == 0
    full_key = "productid is not null and offset is not null and accountoffset is not null"
    clean = profiles.where(full_key).dropDuplicates(PROFILE_KEY)
    assert insert_keyed(spark, clean, name).count() == 0
    assert spark.table(name).count() == clean.count()
    # The same keys again are duplicates of stored rows.
    assert insert_keyed(spark, clean.limit(3), name).count() == 3


def test_copy_keyed_table_rejects_duplicate_keys(spark, small):
    from tidemark.plans.layout import KeyViolation, copy_keyed_table
    from tidemark.session import unique_name

    dup = spark.read.parquet(f"{small}/device_profiles.parquet").limit(5)
    name = unique_name("copy")
    with pytest.raises(KeyViolation):
        copy_keyed_table(spark, dup.unionByName(dup), name, scratch_path(spark, name), DEVICE_KEY)
    assert not spark.catalog.tableExists(name)


def test_export_fails_when_folder_exists(spark, small):
    from tidemark.sources.files import export_parquet

    path = scratch_path(spark, "exists")
    df = spark.read.parquet(f"{small}/event_docs.parquet")
    export_parquet(df, path)
    with pytest.raises(Exception):
        export_parquet(df, path)
    assert spark.read.parquet(path).count() == df.count()


def test_refresh_twice_gives_same_table(spark, small):
    from tidemark.plans.refresh import refresh_table
    from tidemark.schemas import BEHAVIOUR_COLUMNS, BEHAVIOUR_FIELDS, struct
    from tidemark.session import unique_name
    from tidemark.sources.warehouse import create_empty_table

    name = unique_name("behaviour")
    create_empty_table(spark, name, struct(BEHAVIOUR_FIELDS), scratch_path(spark, name))
    src = spark.read.parquet(f"{small}/behaviour_rows.parquet")
    refresh_table(src, name, BEHAVIOUR_COLUMNS)
    refresh_table(src, name, BEHAVIOUR_COLUMNS)
    assert bag(spark.table(name).collect()) == bag(src.collect())


def test_stream_enrich_restart_appends_nothing_twice(spark, small):
    from tidemark.schemas import ACCOUNT_DOC_SCHEMA, EVENT_SCHEMA
    from tidemark.streaming.enrich import read_collection, start_enrich_stream

    target = scratch_path(spark, "wide")
    ck = scratch_path(spark, "ck")
    profiles = spark.read.schema(ACCOUNT_DOC_SCHEMA).parquet(f"{small}/account_docs.parquet")
    pattern = st.watch_pattern(f"{small}/event_docs.parquet")
    for _ in range(2):
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(pattern)
        start_enrich_stream(stream, profiles, target, ck).awaitTermination()
    got = read_collection(spark, target, ev.WIDE_COLUMNS).count()
    assert got == ev.enrich_event_documents(spark, small).count()


def test_hash_layout_has_both_levels(spark, small):
    import re

    from tidemark.plans.layout import hash_group, rows_table, write_hashed

    name = pr._hash_twin(spark, small)
    profiles = spark.read.parquet(f"{small}/account_docs.parquet")
    write_hashed(spark, profiles.repartition(20), name)
    assert spark.table(name).schema == profiles.schema
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {rows_table(name)}").collect()}
    assert info["Num Buckets"] == "8" and info["Bucket Columns"] == "[`offset`]"
    assert "tidemark.primary_key=productid,offset,accountoffset" in info["Table Properties"]
    folders, buckets = set(), set()
    files = spark.table(name).inputFiles()
    assert len(files) <= 32  # one for each group and bucket, not for each write task
    for f in files:
        folders.add(re.search(r"productid_hash=(\d+)", f).group(1))
        buckets.add(re.search(r"_(\d{5})\.c\d{3}", f).group(1))
    assert folders <= {"0", "1", "2", "3"} and len(buckets) <= 8
    # Every row sits in the folder of its product's hash group.
    stored = spark.table(rows_table(name))
    wrong = stored.where(F.col("productid_hash") != hash_group(F.col("productid"), 4))
    assert wrong.count() == 0 and stored.count() == profiles.count()


def test_compaction_thresholds(spark, small):
    from tidemark.plans.layout import compact_table, file_stats, needs_compaction
    from tidemark.session import unique_name
    from tidemark.sources.warehouse import append_by_position, replace_table

    snaps = spark.read.parquet(f"{small}/device_snapshots.parquet")
    name = unique_name("snaps")
    replace_table(snaps, name, scratch_path(spark, name), partition_by=["partitionid"])
    assert not needs_compaction(spark, name, min_files=4)
    for _ in range(4):  # four more small loads into the same slots
        append_by_position(spark.table(name).limit(5), name)
    assert needs_compaction(spark, name, min_files=4)
    before = bag(spark.table(name).collect())
    compact_table(
        spark, name, scratch_path(spark, "staging"), DEVICE_KEY, partition_by=["partitionid"]
    )
    n_files, size, most = file_stats(spark, spark.table(name))
    assert most == 1 and size > 0
    assert bag(spark.table(name).collect()) == before


def test_compaction_gives_no_task_a_large_part_of_a_table(spark, small, monkeypatch):
    from tidemark.plans import layout
    from tidemark.session import unique_name
    from tidemark.sources.warehouse import replace_table

    snaps = spark.read.parquet(f"{small}/device_snapshots.parquet")
    name = unique_name("snaps")
    replace_table(snaps, name, scratch_path(spark, name))
    before = bag(spark.table(name).collect())
    monkeypatch.setattr(layout, "file_stats", lambda *_: (40, 1 << 30, 40))  # as if it held 1 GB
    layout.compact_table(spark, name, scratch_path(spark, "staging"), DEVICE_KEY)
    assert len(spark.table(name).inputFiles()) == 8
    assert bag(spark.table(name).collect()) == before


def test_compaction_finishes_a_swap_that_was_cut_short(spark, small):
    from tidemark.plans.layout import compact_table
    from tidemark.session import unique_name
    from tidemark.sources.warehouse import rename_table, replace_table

    snaps = spark.read.parquet(f"{small}/device_snapshots.parquet").limit(50)
    name = unique_name("snaps")
    replace_table(snaps, f"{name}__compact", scratch_path(spark, name))
    replace_table(snaps.limit(0), name, scratch_path(spark, "live"))
    rename_table(spark, name, f"{name}__old")  # stopped here
    compact_table(spark, name, scratch_path(spark, "staging"), DEVICE_KEY)
    assert spark.table(name).count() == 50
    assert not spark.catalog.tableExists(f"{name}__old")


def test_layout_jobs_refuse_an_existing_name(spark, small):
    from tidemark.plans.layout import copy_keyed_table, create_hash_table, write_hashed
    from tidemark.schemas import ACCOUNT_DOC_SCHEMA, PROFILE_KEY
    from tidemark.session import unique_name

    name = unique_name("twin")
    create_hash_table(
        spark, name, ACCOUNT_DOC_SCHEMA, scratch_path(spark, name), PROFILE_KEY,
        ("productid", 4), ("offset", 8),
    )
    profiles = spark.read.parquet(f"{small}/account_docs.parquet")
    write_hashed(spark, profiles.limit(7), name)
    with pytest.raises(ValueError):
        create_hash_table(
        spark, name, ACCOUNT_DOC_SCHEMA, scratch_path(spark, name), PROFILE_KEY,
        ("productid", 4), ("offset", 8),
    )
    with pytest.raises(ValueError):
        devices = spark.read.parquet(f"{small}/device_profiles.parquet")
        copy_keyed_table(spark, devices, name, scratch_path(spark, name), DEVICE_KEY)
    assert spark.table(name).count() == 7
