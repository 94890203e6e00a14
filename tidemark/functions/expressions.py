"""Reusable column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# ASCII white space around a number: space, tab, line feed, vertical tab,
# form feed and carriage return.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
STRICT_INTEGER_PATTERN = f"^{_ASCII_SPACE}*([+-]?[0-9]+){_ASCII_SPACE}*\\z"


def strict_integer(text: Column | str, target: DataType) -> Column:
    """Convert text to an integer type, or null when it is not a plain integer.

    A value converts when, after dropping leading and trailing ASCII white
    space, it is an optional sign followed by ASCII digits and fits ``target``.
    Anything else (empty text, words, decimals, exponents, full-width digits,
    overflow) gives null, as does a null input.
    """
    text = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(text, STRICT_INTEGER_PATTERN, 1)
    return F.when(digits == "", F.lit(None).cast(target)).otherwise(
        digits.try_cast(target)
    )


def all_keys_present(keys: list[str]) -> Column:
    """True when no part of the key is null."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def any_key_missing(keys: list[str]) -> Column:
    """True when some part of the key is null."""
    return ~all_keys_present(keys)


def table_order() -> list[Column]:
    """Columns that give the position of each row in the files it was read from.

    Files are ordered by modification time and path, rows by their index in
    the file, so the order is the order of arrival for an append-only folder.
    Needs a file source that exposes the hidden ``_metadata`` column.
    """
    return [
        F.col("_metadata.file_modification_time").alias("__file_time"),
        F.col("_metadata.file_path").alias("__file_path"),
        F.col("_metadata.row_index").alias("__row_index"),
    ]


def row_digest(columns: list[str]) -> Column:
    """A 128-bit digest of a row, equal for equal rows; null equals null."""
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
