"""Typed loads of text-staged rows that set bad rows aside.

Each integer column converts by the strict rule of
:func:`tidemark.functions.strict_integer`; string columns are loaded as they
are.  A row is bad when any non-null value fails to convert.  Good rows are
appended to the target table; for bad rows, one record per failing value
(origin file, line, column, raw text) is written to a side path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tidemark.functions import strict_integer

_FAILED = "__failed"


def _is_integer(field) -> bool:
    return isinstance(field.dataType, IntegralType)


def convert(staged: DataFrame, target: StructType, origin: list[str]) -> DataFrame:
    """Typed columns of ``target`` plus ``origin`` columns and the list of
    failing ``(column_name, raw_value)`` pairs of each row."""
    typed = []
    failures = []
    for field in target.fields:
        raw = F.col(field.name)
        if _is_integer(field):
            value = strict_integer(raw, field.dataType)
            typed.append(value.alias(field.name))
            failures.append(
                F.when(
                    raw.isNotNull() & value.isNull(),
                    F.struct(
                        F.lit(field.name.lower()).alias("column_name"),
                        raw.alias("raw_value"),
                    ),
                )
            )
        else:
            typed.append(raw.cast(field.dataType).alias(field.name))
    failed = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array()
    return staged.select(*[F.col(c) for c in origin], *typed, failed.alias(_FAILED))


def good_rows(converted: DataFrame, target: StructType) -> DataFrame:
    """Rows whose every value converted, in the target's columns."""
    return converted.where(F.size(_FAILED) == 0).select(*target.fieldNames())


def rejected_values(converted: DataFrame, origin: list[str]) -> DataFrame:
    """One row per failing value: the origin columns, column_name, raw_value."""
    return converted.select(*origin, F.explode(_FAILED).alias("__f")).select(
        *origin, "__f.column_name", "__f.raw_value"
    )


def load_skip_bad(
    staged: DataFrame,
    target: StructType,
    origin: list[str],
    write_good,
    reject_path: str,
) -> None:
    """Write rejected values to ``reject_path``, then hand good rows to
    ``write_good`` (for example an append to the profile table).

    The staged files are read once per output; they do not change in between.
    """
    converted = convert(staged, target, origin)
    rejected_values(converted, origin).write.mode("errorifexists").parquet(reject_path)
    write_good(good_rows(converted, target))
