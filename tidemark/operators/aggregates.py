"""Whole-table aggregates that return scalars to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_summary(df: DataFrame, cursor_col: str) -> tuple[int, int | None]:
    """Row count and greatest ``cursor_col`` of ``df`` in one pass.

    The maximum is null when the table is empty or every value is null.  Both
    come from one partial-then-final aggregation, so only two numbers reach
    the driver.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.max(cursor_col).alias("m")).first()
    return int(row["n"]), (None if row["m"] is None else int(row["m"]))


def high_water_mark(df: DataFrame, column: str):
    """Greatest value of ``column`` over the whole table, or None."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows; stops at the first row found."""
    return df.isEmpty()
