"""Streaming jobs run against a folder of tables.

Each job reads its feed table as a file stream (so a feed folder that keeps
receiving files works the same way), processes every available micro-batch
with ``availableNow`` and returns the final result, which equals the batch
job's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import table_order
from tidemark.plans.event_jobs import (
    event_order,
    EVENT_ORDER_COLUMNS,
    KTH,
    SLIDING_WINDOW,
    WIDE_COLUMNS,
)
from tidemark.plans.snapshot_jobs import DeviceTables, writable_ring
from tidemark.schemas import (
    ACCOUNT_DOC_SCHEMA,
    DEVICE_SOURCE_SCHEMA,
    EVENT_SCHEMA,
)
from tidemark.session import scratch_path
from tidemark.sources.folder import TableFolder
from tidemark.streaming.changes import start_change_stream
from tidemark.streaming.enrich import read_collection, start_enrich_stream
from tidemark.streaming.kth import current_values, start_running_kth
from tidemark.streaming.sliding import current_results, start_sliding_max_stream


def watch_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources watch a folder or a glob pattern; a table stored as a
    single file is watched through a pattern that matches only that file, so
    files added next to it later are not picked up by mistake.
    """
    return f"{path[:-1]}[{path[-1]}]"


# Files taken into one micro-batch: bounds each batch on a busy feed folder.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    path = watch_pattern(TableFolder(spark, folder).path(name))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(path)
    )


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the event stream with profile attributes into the wide collection."""
    target = scratch_path(spark, "wide_stream")
    profiles = TableFolder(spark, folder).read("account_docs", ACCOUNT_DOC_SCHEMA)
    query = start_enrich_stream(
        _stream(spark, folder, "event_docs", EVENT_SCHEMA),
        profiles,
        target,
        scratch_path(spark, "checkpoint"),
    )
    _finish(query)
    return read_collection(spark, target, WIDE_COLUMNS)


def running_kth_largest(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the k-th largest duration kept current over the event stream."""
    target = scratch_path(spark, "kth_stream")
    query = start_running_kth(
        _stream(spark, folder, "event_docs", EVENT_SCHEMA),
        "productid",
        "_td_event_duration",
        KTH,
        target,
        scratch_path(spark, "checkpoint"),
    )
    _finish(query)
    return current_values(spark, target, "productid", "kth_duration")


def stream_sliding_max(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding k-event maxima per device, maintained over the event stream."""
    work = scratch_path(spark, "sliding_stream")
    query = start_sliding_max_stream(
        spark,
        _stream(spark, folder, "event_docs", EVENT_SCHEMA),
        "offset",
        event_order(),
        EVENT_ORDER_COLUMNS,
        "_td_event_duration",
        SLIDING_WINDOW,
        work,
        scratch_path(spark, "checkpoint"),
        out="max_duration",
    )
    _finish(query)
    return current_results(spark, work, "offset", "max_duration")


def stream_device_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the device change feed, read as a stream, to the snapshot ring;
    returns the slot written last."""
    tables = DeviceTables(spark, folder)
    ring, log = writable_ring(spark, tables)
    feed = _stream(spark, folder, "device_changes", DEVICE_SOURCE_SCHEMA).select(
        "*", *table_order()
    )
    query = start_change_stream(
        spark,
        feed,
        ring,
        log,
        scratch_path(spark, "checkpoint"),
        ["process_time", "lastsessiontime", "__file_time", "__file_path", "__row_index"],
    )
    _finish(query)
    return ring.read_slot(log.latest().slot).drop("partitionid")
