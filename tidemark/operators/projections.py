"""Projections, column edits and filters.

Each function maps a DataFrame to a DataFrame with built-in column
expressions, so Catalyst prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from tidemark.schemas import ACTION_COLUMNS, PROFILE_COLUMNS

# Record kinds that a warehouse load knows, with the columns each one loads.
KIND_COLUMNS = {"profile": PROFILE_COLUMNS, "action": ACTION_COLUMNS}


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pick ``columns`` in the given order."""
    return df.select(*[F.col(c) for c in columns])


def columns_for_kind(kind: str) -> list[str]:
    """Columns loaded for a record kind; an unknown kind is an error."""
    try:
        return KIND_COLUMNS[kind]
    except KeyError:
        raise ValueError(
            f"unknown record kind {kind!r}; expected one of {sorted(KIND_COLUMNS)}"
        ) from None


def route_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Project a whole load onto the columns of its record kind."""
    return project(df, columns_for_kind(kind))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*names)


def stamp_constant(
    df: DataFrame, column: str, value, dtype: DataType = IntegerType()
) -> DataFrame:
    """Replace ``column`` by a constant of ``dtype``; the column moves to the end."""
    return df.drop(column).withColumn(column, F.lit(value).cast(dtype))


def shift_column(df: DataFrame, column: str, delta: int) -> DataFrame:
    """Add ``delta`` to ``column`` in place; null stays null."""
    target = df.schema[column].dataType
    return df.withColumn(column, (F.col(column) + F.lit(delta)).cast(target))


def restamp(df: DataFrame, column: str, value) -> DataFrame:
    """Set ``column`` to a constant on every row, in place, keeping its type."""
    target = df.schema[column].dataType
    return df.withColumn(column, F.lit(value).cast(target))


def rekey(df: DataFrame, column: str, delta: int) -> DataFrame:
    """Shift a key column by ``delta``; the column moves to the end."""
    target = df.schema[column].dataType
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, (F.col(column) + F.lit(delta)).cast(target).alias(column))


def changed_since(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows whose ``column`` is at or after ``mark``; null never qualifies.

    The bare column is compared with a literal so the predicate reaches the
    Parquet reader as a pushed filter.
    """
    return df.where(F.col(column) >= F.lit(mark))


def assign_ids(
    df: DataFrame, base: int = 0, column: str = "id", interleaved: bool = False
) -> DataFrame:
    """Prefix each row with a unique 64-bit id greater than ``base``.

    Ids come from ``monotonically_increasing_id`` (partition index in the
    upper bits, row index in the lower), so they are unique without a shuffle
    and gaps are allowed.  With ``interleaved``, row i of partition p out of n
    gets ``i * n + p + base + 1`` instead, which keeps ids small and dense
    when partitions are about equal.  Either way ids depend on how rows are
    split, so write the result out before using them elsewhere.
    """
    if interleaved:
        parts = df.rdd.getNumPartitions()
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        ident: Column = row * F.lit(parts) + F.spark_partition_id() + F.lit(base + 1)
    else:
        ident = F.monotonically_increasing_id() + F.lit(base + 1)
    return df.select(ident.alias(column), *[F.col(c) for c in df.columns])


def preview(
    df: DataFrame, columns: list[str], rows: int = 10, order_by: list[str] | None = None
) -> DataFrame:
    """Up to ``rows`` rows of ``columns`` for a quick look.

    Without ``order_by`` any rows are taken (the scan stops early); with it
    the first rows in that order are taken, which is repeatable.
    """
    out = df.select(*columns) if not order_by else df.orderBy(*order_by).select(*columns)
    return out.limit(rows)
