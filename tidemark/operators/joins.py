"""Joins: dictionary lookup, event enrichment and unchanged-row detection.

Broadcasts are only requested for a side whose row count has been checked
against a bound; anything larger is left to the planner, which with adaptive
execution still switches to a broadcast at run time when the measured shuffle
output is small.  Keys that hold a large share of one side are salted so a
single busy device never lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_SALT = "__salt"
_SALTS = "__salts"
# Rows with a null key are spread by a salt below this number.
_NULL_SALTS = 1 << 16


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if fits(df, max_rows) else df


def dictionary_join(
    docs: DataFrame,
    dictionary: DataFrame,
    code: str,
    ident: str = "id",
    max_dictionary_rows: int = 1_000_000,
) -> DataFrame:
    """Inner equi-join of document codes to dictionary ids.

    Emits ``(code, id)`` for every matching pair, with no dedup: repeated
    documents and repeated dictionary ids each give rows.  Null codes and codes
    without an id give nothing.  The dictionary is broadcast when it is within
    ``max_dictionary_rows``.
    """
    left = docs.select(F.col(code))
    right = checked_broadcast(dictionary.select(F.col(ident)), max_dictionary_rows)
    return left.join(right, left[code] == right[ident], "inner").select(
        left[code], right[ident]
    )


def unchanged_rows(old: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key equals no key of ``changed``.

    A left anti-join; a null key part never equals anything, so such rows of
    ``old`` are always kept.
    """
    return old.join(changed.select(*keys), on=keys, how="left_anti")


def hot_keys(
    df: DataFrame,
    keys: list[str],
    rows_per_task: int,
) -> DataFrame | None:
    """Keys carrying more than ``rows_per_task`` rows, with their salt counts.

    Counting is a partial aggregation over the key columns only.  With
    ``rows_per_task`` an even share of the rows, fewer keys than tasks can
    exceed it, so the result is small and may be broadcast; ``None`` when no
    key is that large.
    """
    counts = df.where(_all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return hot_counts(counts, keys, "__n", rows_per_task)


def hot_counts(
    counts: DataFrame, keys: list[str], count: str, rows_per_task: int
) -> DataFrame | None:
    """:func:`hot_keys` from a table that already has each key's row ``count``."""
    top = counts.where(F.col(count) > F.lit(rows_per_task)).select(*keys, count).collect()
    if not top:
        return None
    spark = counts.sparkSession
    rows = [
        tuple(r[k] for k in keys) + (int(math.ceil(r[count] / rows_per_task)),)
        for r in top
    ]
    schema = StructType(
        list(counts.select(*keys).schema.fields) + [StructField(_SALTS, IntegerType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def _all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame | None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting hot keys.

    Rows of ``big`` with a hot key get a salt in ``[0, salts)`` from a hash of
    the whole row; the matching rows of ``small`` are repeated once per salt.
    Other keys use salt 0 on both sides, so only hot keys' rows of ``small`` are
    copied.  Rows of ``big`` with a null key match nothing and are spread over
    all tasks by their salt.  Results equal the plain join for inner and left
    joins.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in _hash_columns(big)])
    spread_nulls = F.when(~_all_present(keys), F.pmod(row_hash, F.lit(_NULL_SALTS)).cast("int"))
    if hot is None:
        salted = big.withColumn(_SALT, spread_nulls.otherwise(F.lit(0)))
        # Always 0, but not a literal, which would not serve as a join key.
        zero = F.pmod(F.xxhash64(*keys), F.lit(1)).cast("int")
        return salted.join(small.withColumn(_SALT, zero), on=keys + [_SALT], how=how).drop(_SALT)
    hot_b = F.broadcast(hot)
    big_s = big.join(hot_b, on=keys, how="left").withColumn(
        _SALT,
        spread_nulls.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
            F.pmod(row_hash, F.col(_SALTS).cast("long")).cast("int")
        ),
    ).drop(_SALTS)
    small_s = small.join(hot_b, on=keys, how="left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_SALTS) - 1)
            )
        ),
    ).drop(_SALTS)
    return big_s.join(small_s, on=keys + [_SALT], how=how).drop(_SALT)


def _hash_columns(df: DataFrame) -> list[str]:
    """Fixed-width columns to salt by (cheap to hash), or all when there are none."""
    fixed = [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))
    ]
    return fixed or df.columns


def enrich(
    events: DataFrame,
    profiles: DataFrame,
    attributes: list[str],
    keys: list[str] | None = None,
    hot: DataFrame | None = None,
    broadcast_profiles: bool = False,
) -> DataFrame:
    """Left outer join of events to profile ``attributes`` on ``keys``.

    Every event row, copies included, yields one row per matching profile row
    or one row with null attributes; a null key matches nothing.  Output keeps
    the event columns in order, then ``attributes`` in the given order.  With
    ``hot`` (see :func:`hot_keys`), busy keys are salted.  With
    ``broadcast_profiles`` (for a profile side whose size was checked) the
    events are not shuffled at all.
    """
    keys = keys or ["offset"]
    event_cols = events.columns
    right = profiles.select(*[F.col(k) for k in keys], *[F.col(a) for a in attributes])
    if broadcast_profiles:
        right = F.broadcast(right)
    # Rename profile columns that clash with event columns before the join.
    renamed = {a: f"__p_{a}" for a in attributes if a in event_cols and a not in keys}
    for a, new in renamed.items():
        right = right.withColumnRenamed(a, new)
    if broadcast_profiles:
        joined = events.join(right, on=keys, how="left")
    else:
        joined = salted_join(events, right, keys, "left", hot)
    return joined.select(
        *[F.col(c) for c in event_cols],
        *[F.col(renamed.get(a, a)).alias(a) for a in attributes],
    )
