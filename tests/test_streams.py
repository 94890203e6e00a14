"""Stream jobs over feeds split into several micro-batches, with late rows."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.streaming import stream_jobs
from tidemark.operators.ranking import sliding_max
from tidemark.streaming.sliding import current_results, start_sliding_max_stream

SCHEMA = "offset long, starttime long, updatetime long, dur long"


def _order():
    return [F.col("starttime").asc(), F.col("updatetime").asc_nulls_first(), F.col("dur").asc()]


def test_stream_sliding_max_handles_late_events(spark):
    rnd = random.Random(11)
    batches = []
    for b in range(5):
        rows = []
        for _ in range(60):
            device = rnd.choice([1, 1, 1, 2, 3, None])
            # Some events arrive late: their start time lies before earlier batches.
            start = rnd.randint(0, 30) + (b * 10 if rnd.random() < 0.7 else 0)
            upd = rnd.choice([None, start + 1, start + 5])
            rows.append((device, start, upd, rnd.randint(-3, 40)))
        rows.append(rows[0])  # an exact copy counts as its own event
        batches.append(rows)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{work}/feed/{i:03d}")
    stream = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{work}/feed/*")
    )
    q = start_sliding_max_stream(
        spark, stream, "offset", _order(), ["starttime", "updatetime", "dur"], "dur", 3,
        f"{work}/state", f"{work}/ck", out="m",
    )
    q.awaitTermination()
    assert q.exception() is None
    got = current_results(spark, f"{work}/state", "offset", "m")
    everything = spark.createDataFrame([r for rows in batches for r in rows], SCHEMA).where(
        "offset is not null and starttime is not null and dur is not null"
    )
    want = sliding_max(everything, ["offset"], _order(), "dur", 3, out="m")
    assert bag(got.collect()) == bag(want.collect())
    # Five batches ran, and later ones rewrote only tails of the devices.
    written = spark.read.parquet(f"{work}/state/results")
    assert written.select("batch").distinct().count() == 5


def test_change_stream_over_many_batches(spark, small):
    import pyarrow.parquet as pq

    from tidemark.functions import table_order
    from tidemark.plans.ring import CommitLog, SnapshotRing
    from tidemark.schemas import DEVICE_COLUMNS, DEVICE_KEY, DEVICE_SOURCE_SCHEMA
    from tidemark.streaming.changes import start_change_stream

    changes = pq.read_table(f"{small}/device_changes.parquet").to_pylist()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = 4
    size = -(-len(changes) // parts)
    for i in range(parts):
        chunk = changes[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, DEVICE_SOURCE_SCHEMA).coalesce(1).write.parquet(
            f"{work}/feed/{i:03d}"
        )
    ring = SnapshotRing(spark, f"{work}/ring")
    log = CommitLog(spark, f"{work}/log")
    start = spark.read.parquet(f"{small}/device_snapshots.parquet").where("partitionid = 3")
    ring.write_slot(start, 3)
    log.append(3, 1)
    feed = (
        spark.readStream.schema(DEVICE_SOURCE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{work}/feed/*")
        .select("*", *table_order())
    )
    q = start_change_stream(
        spark, feed, ring, log, f"{work}/ck",
        ["process_time", "lastsessiontime", "__file_time", "__file_path", "__row_index"],
    )
    q.awaitTermination()
    assert q.exception() is None
    top = log.latest()
    assert top.seq == 1 + parts and top.slot == (3 + parts) % 10
    # Brute force: the winning change per key, then untouched starting rows.
    best = {}
    for i, r in enumerate(changes):
        k = tuple(r[c] for c in DEVICE_KEY)
        lst = r["lastsessiontime"]
        rank = (r["process_time"], (0, 0) if lst is None else (1, lst), i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    want = {tuple(r[c] for c in DEVICE_COLUMNS) for _, r in best.values()}
    want |= {
        tuple(r[c] for c in DEVICE_COLUMNS)
        for r in start.collect()
        if tuple(r[c] for c in DEVICE_KEY) not in best
    }
    got = ring.read_slot(top.slot).select(*DEVICE_COLUMNS)
    assert bag(got.collect()) == bag(want)


def test_stream_sliding_max_skips_batches_without_usable_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [
        [(1, 1, None, 5), (1, 2, None, 9)],
        [(None, 3, None, 4), (2, 4, None, None)],  # nothing usable
        [(1, 0, None, 7)],  # late: goes before both earlier events
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{work}/feed/{i:03d}")
    stream = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{work}/feed/*")
    )
    q = start_sliding_max_stream(
        spark, stream, "offset", _order(), ["starttime", "updatetime", "dur"], "dur", 2,
        f"{work}/state", f"{work}/ck", out="m",
    )
    q.awaitTermination()
    assert q.exception() is None
    got = current_results(spark, f"{work}/state", "offset", "m")
    assert bag(got.collect()) == bag([(1, 2, 7), (1, 3, 9)])


def test_sliding_stream_without_usable_events_gives_no_rows(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = spark.read.parquet(f"{small}/event_docs.parquet").limit(5)
    events.withColumn("offset", F.lit(None).cast("long")).coalesce(1).write.parquet(f"{folder}/event_docs.parquet")
    assert stream_jobs.stream_sliding_max(spark, folder).collect() == []
