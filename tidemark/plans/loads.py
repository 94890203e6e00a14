"""Loading jobs: event enrichment, warehouse loads and test-data synthesis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.joins import dictionary_join, enrich, fits, hot_keys
from tidemark.operators.partitioning import spread
from tidemark.operators.projections import columns_for_kind, project, restamp, shift_column
from tidemark.schemas import ACCOUNT_DOC_SCHEMA, ENRICH_ATTRIBUTES, EVENT_SCHEMA
from tidemark.sources.documents import DocumentStore
from tidemark.sources.warehouse import append_by_position


def rows_per_task(spark: SparkSession, total: int) -> int:
    """Rows one join task should handle: an even share over the shuffle width."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    width = int(setting) if str(setting).isdigit() else 200
    return max(10_000, total // max(1, width))


# Profile sides up to this many rows (key and 15 attributes, a few tens of
# megabytes) are broadcast to every task instead of shuffling the events.
BROADCAST_PROFILE_ROWS = 200_000


def enrich_events(
    events: DataFrame,
    profiles: DataFrame,
    keys: list[str] | None = None,
    attributes: list[str] = ENRICH_ATTRIBUTES,
    salt_hot_keys: bool = True,
    broadcast_rows: int = BROADCAST_PROFILE_ROWS,
    task_rows: int | None = None,
) -> DataFrame:
    """Events left-joined on ``keys`` (default the device offset) to profile
    attributes.

    With the default key, the device alone rather than the full profile key,
    a device with several accounts multiplies its events; that fan-out is kept.

    When the profile side has at most ``broadcast_rows`` rows it is broadcast
    and the events stay where they are, so no device can overload a task.
    Otherwise both sides are shuffled on the key, and keys carrying more than
    one task's share of events (``task_rows``, by default an even share over
    the shuffle width) are salted over several tasks.
    """
    keys = keys or ["offset"]
    if fits(profiles, broadcast_rows):
        return enrich(spread(events), profiles, attributes, keys, broadcast_profiles=True)
    hot = None
    if salt_hot_keys:
        share = task_rows or rows_per_task(events.sparkSession, events.count())
        hot = hot_keys(events, keys, share)
    return enrich(spread(events), profiles, attributes, keys, hot)


def run_enrich_events(
    store: DocumentStore,
    profile_collection: str,
    event_collection: str,
    target_collection: str,
    keys: list[str] | None = None,
    target_store: DocumentStore | None = None,
) -> None:
    """Build the wide event collection: read both collections with their
    declared schemas, enrich, and append to the target collection (in
    ``target_store`` when given, else in ``store``)."""
    events = store.read(event_collection, EVENT_SCHEMA)
    profiles = store.read(profile_collection, ACCOUNT_DOC_SCHEMA)
    (target_store or store).append(enrich_events(events, profiles, keys), target_collection)


def publish_brand_matches(
    store: DocumentStore,
    profiles: DataFrame,
    dictionary: DataFrame,
    target_collection: str,
    code: str = "_td_brand",
) -> None:
    """Overwrite ``target_collection`` with every (code, id) dictionary match."""
    store.overwrite(dictionary_join(profiles, dictionary, code), target_collection)


def run_warehouse_load(
    store: DocumentStore,
    docs: DataFrame,
    dictionary: DataFrame,
    kind: str,
    table: str,
    brand_collection: str,
    profiles_for_brands: DataFrame | None = None,
) -> None:
    """Warehouse load of one record kind.

    The kind is checked before anything is written.  The brand matches of
    the profile documents are published first, then ``docs`` is projected onto
    the kind's columns and appended to ``table`` by position.
    """
    columns = columns_for_kind(kind)
    brand_source = profiles_for_brands if profiles_for_brands is not None else docs
    publish_brand_matches(store, brand_source, dictionary, brand_collection)
    append_by_position(project(docs, columns), table)


def brand_codes(docs: DataFrame, code: str = "_td_brand") -> DataFrame:
    """The brand codes of a collection; documents without the field have none,
    so the result is then empty and the collection is not scanned for it."""
    if code in docs.columns:
        return docs
    spark = docs.sparkSession
    return spark.createDataFrame([], f"`{code}` int")


def synthesize_events(
    events: DataFrame, day: int, delta: int, province: str = "_td_current_province"
) -> DataFrame:
    """Clone events under another day and a shifted province code.

    ``day`` and ``delta`` are typed integers; the day is stored as given.
    """
    shifted = shift_column(spread(events), province, int(delta))
    return restamp(shifted, "starttime_day", int(day))
