"""Set operations: distinct union and shifted copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPY = "__copy"


def union_distinct(a: DataFrame, b: DataFrame, distinct: bool = True) -> DataFrame:
    """Union by column name that removes whole-row duplicates.

    Null equals null when rows are compared.  With ``distinct=False`` the rows
    are only appended, which saves a shuffle when the inputs are known to hold
    no duplicates (and is needed for map columns, which cannot be compared).
    """
    out = a.unionByName(b)
    return out.distinct() if distinct else out


def shifted_copies(df: DataFrame, column: str, copies: int, step: int) -> DataFrame:
    """``copies`` copies of every row with ``column + step * i`` for i = 1..copies.

    The shifted column moves to the end.  Zero copies gives an empty frame.
    The copies are made with one ``explode`` in a single pass over ``df``.
    """
    if copies < 0:
        raise ValueError("copies must not be negative")
    target = df.schema[column].dataType
    others = [F.col(c) for c in df.columns if c != column]
    if copies == 0:
        return df.select(*others, F.col(column)).limit(0)
    copy = F.explode(F.sequence(F.lit(1), F.lit(copies)))
    return (
        df.select(*others, F.col(column), copy.alias(_COPY))
        .select(
            *others,
            (F.col(column) + F.col(_COPY) * F.lit(step)).cast(target).alias(column),
        )
    )
