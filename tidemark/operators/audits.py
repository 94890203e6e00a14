"""Data-quality audits over snapshots, profiles and events.

All of them pre-aggregate before any join, so the joined sides are one row per
key and a busy key cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import all_keys_present, any_key_missing
from tidemark.operators.joins import checked_broadcast


def null_key_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a null key part, as stored; no upsert can ever replace them."""
    return rows.where(any_key_missing(keys))


def duplicate_keys(
    rows: DataFrame, keys: list[str], columns: list[str], min_versions: int = 2
) -> DataFrame:
    """Keys held by at least ``min_versions`` distinct rows over ``columns``.

    Null equals null when rows are compared; exact copies count once.  Rows
    with a null key part are not considered.
    """
    return (
        rows.where(all_keys_present(keys))
        .select(*columns)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= min_versions)
    )


def key_versions(
    rows: DataFrame, keys: list[str], columns: list[str], slot_col: str
) -> DataFrame:
    """Per key, how many slots hold it and how many distinct rows it has."""
    present = rows.where(all_keys_present(keys))
    slots = present.groupBy(*keys).agg(
        F.count_distinct(slot_col).cast("long").alias("n_slots")
    )
    versions = (
        present.select(*columns)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return slots.join(versions, on=keys, how="inner").select(
        *keys, "n_slots", "n_versions"
    )


def snapshot_diff(
    newer: DataFrame, older: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Keys added, removed or changed between two snapshots.

    A key is changed when both snapshots hold it but their sets of distinct
    rows differ (null equals null).  Rows with a null key part are ignored.
    Distinct rows of both sides are grouped once by all columns, then by key.
    """
    tagged = (
        newer.where(all_keys_present(keys))
        .select(*columns, F.lit(1).alias("__new"), F.lit(0).alias("__old"))
        .unionByName(
            older.where(all_keys_present(keys)).select(
                *columns, F.lit(0).alias("__new"), F.lit(1).alias("__old")
            )
        )
    )
    per_row = tagged.groupBy(*columns).agg(
        F.max("__new").alias("__in_new"), F.max("__old").alias("__in_old")
    )
    per_key = per_row.groupBy(*keys).agg(
        F.max("__in_new").alias("__has_new"),
        F.max("__in_old").alias("__has_old"),
        F.min(F.col("__in_new") * F.col("__in_old")).alias("__all_shared"),
    )
    change = (
        F.when(F.col("__has_old") == 0, F.lit("added"))
        .when(F.col("__has_new") == 0, F.lit("removed"))
        .when(F.col("__all_shared") == 0, F.lit("changed"))
    )
    return (
        per_key.select(*keys, change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def unmatched_codes(
    docs: DataFrame,
    code: str,
    dictionary: DataFrame,
    ident: str = "id",
    max_dictionary_rows: int = 1_000_000,
) -> DataFrame:
    """Codes that match no dictionary id, with the number of rows carrying each.

    Null is a code of its own and never matches.  Codes are counted first, so
    the anti-join sees one row per distinct code.
    """
    counts = docs.groupBy(code).agg(F.count(F.lit(1)).alias("n_rows"))
    ids = checked_broadcast(dictionary.select(F.col(ident)), max_dictionary_rows)
    return counts.join(ids, counts[code] == ids[ident], "left_anti").select(
        code, "n_rows"
    )


def enrichment_fanout(events: DataFrame, profiles: DataFrame, key: str) -> DataFrame:
    """Per non-null key: events, matching profiles and the rows enrichment emits."""
    ev = (
        events.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    pr = (
        profiles.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_profiles"))
    )
    n_profiles = F.coalesce(F.col("n_profiles"), F.lit(0)).cast("long")
    return ev.join(pr, on=key, how="left").select(
        key,
        "n_events",
        n_profiles.alias("n_profiles"),
        (F.col("n_events") * F.greatest(n_profiles, F.lit(1))).alias("n_rows"),
    )


def unmatched_events(
    events: DataFrame, profiles: DataFrame, group: str, key: str
) -> DataFrame:
    """Per ``group`` (null being one group): events and events with no profile.

    An event is unmatched when its key is null or equals no profile key.
    Events are counted per (group, key) before the join with the distinct
    profile keys, so the join sees each pair once.
    """
    pairs = events.groupBy(group, key).agg(F.count(F.lit(1)).alias("__n"))
    known = profiles.where(F.col(key).isNotNull()).select(key).distinct().withColumn(
        "__known", F.lit(True)
    )
    joined = pairs.join(known, on=key, how="left")
    return joined.groupBy(group).agg(
        F.sum("__n").cast("long").alias("n_events"),
        F.coalesce(
            F.sum(F.when(F.col("__known").isNull(), F.col("__n"))), F.lit(0)
        ).cast("long").alias("n_unmatched"),
    )


def key_violations(
    rows: DataFrame, keys: list[str], existing: DataFrame | None = None
) -> DataFrame:
    """Keys that may not be inserted under a primary key.

    ``null_key``: a distinct key tuple with a null part (nulls grouped as
    equal).  ``duplicate_key``: a full key carried by two or more rows, or
    already present in ``existing``.  ``n_rows`` counts the incoming rows.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    if existing is not None:
        held = existing.select(*keys).where(all_keys_present(keys)).distinct()
        held = held.withColumn("__held", F.lit(True))
        counts = counts.join(held, on=keys, how="left")
    else:
        counts = counts.withColumn("__held", F.lit(None).cast("boolean"))
    reason = (
        F.when(any_key_missing(keys), F.lit("null_key"))
        .when((F.col("n_rows") > 1) | F.col("__held").isNotNull(), F.lit("duplicate_key"))
    )
    return (
        counts.select(*keys, reason.alias("reason"), "n_rows")
        .where(F.col("reason").isNotNull())
    )
