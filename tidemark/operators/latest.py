"""Reduce versions of a key to the latest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_RANK = "__rank"


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    ordering: list[Column],
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``ordering`` struct is greatest.

    ``ordering`` is compared as a struct, field by field, with null lowest, so
    ties on the first field fall through to the next.  The reduction is a
    ``max_by`` aggregate, which combines partially on each map task, so a key
    with many versions never sends them all to one task.
    """
    columns = columns or [c for c in df.columns]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*ordering)
    return (
        df.select(*[F.col(k) for k in keys], payload.alias(_ROW), rank.alias(_RANK))
        .groupBy(*keys)
        .agg(F.max_by(F.col(_ROW), F.col(_RANK)).alias(_ROW))
        .select(*[F.col(f"{_ROW}.{c}").alias(c) for c in columns])
    )
