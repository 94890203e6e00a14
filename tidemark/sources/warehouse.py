"""Warehouse tables in the session catalog.

Tables are created with an explicit location, so their files live where the
caller says (shared storage on a cluster) rather than in a default warehouse
folder, and they survive the session that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(
    df: DataFrame,
    name: str,
    path: str,
    compression: str | None = None,
    partition_by: list[str] | None = None,
    write_tasks: int | None = None,
) -> None:
    """Create or replace table ``name`` at ``path`` with the rows of ``df``.

    ``write_tasks`` spreads the rows evenly over that many write tasks (a
    round-robin repartition); ``partition_by`` lays out one folder per value,
    with null values in a folder of their own.  Without ``write_tasks``, rows
    are rebalanced on the partition columns first, so each folder gets few
    files; adaptive execution splits a folder that is too big for one task.
    """
    if write_tasks:
        out = df.repartition(write_tasks)
    elif partition_by:
        out = df.hint("rebalance", *partition_by)
    else:
        out = df
    writer = out.write.mode("overwrite").option("path", path)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_empty_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, list[str]] | None = None,
    sort_by: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create table ``name`` with ``schema`` and no rows; fails if it exists."""
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n, cols = bucket_by
        writer = writer.bucketBy(n, *cols)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)
    if properties:
        set_properties(spark, name, properties)


def create_view(
    spark: SparkSession, name: str, table: str, columns: list[str], properties: dict[str, str]
) -> None:
    """Create a lasting view ``name`` of some columns of ``table``; fails if it exists."""
    pairs = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())
    chosen = ", ".join(map(_quote_column, columns))
    spark.sql(
        f"CREATE VIEW {_quote(name)} TBLPROPERTIES ({pairs}) AS SELECT {chosen} FROM {_quote(table)}"
    )


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Record ``properties`` on a table (keys, layout) as bound parameters."""
    pairs = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({pairs})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties recorded on a table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def append_by_position(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(name)


def overwrite_rows(df: DataFrame, name: str) -> None:
    """Replace every row of a non-partitioned table, keeping its definition."""
    df.write.insertInto(name, overwrite=True)


def overwrite_partition(
    spark: SparkSession, df: DataFrame, name: str, column: str, value: int
) -> None:
    """Replace one static partition of ``name`` with ``df`` and keep the others.

    ``df`` holds the table's data columns in table order.  The partition
    value must be an integer.
    """
    value = int(value)
    spark.sql(
        f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({_quote(column)} = {value}) "
        "SELECT * FROM {src}",
        src=df,
    )


def read_partition(spark: SparkSession, name: str, column: str, value) -> DataFrame:
    """Rows of one partition; the filter prunes the other folders."""
    return spark.table(name).where(F.col(column) == F.lit(value))


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the session catalog knows table ``name``."""
    return spark.catalog.tableExists(name)


def rename_table(spark: SparkSession, old: str, new: str) -> bool:
    """Rename a table; a missing table is a no-op.  Returns whether it ran."""
    if not spark.catalog.tableExists(old):
        return False
    spark.sql(f"ALTER TABLE {_quote(old)} RENAME TO {_quote(new)}")
    return True


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table; a missing table is a no-op.  Returns whether it existed.

    Dropping an external table removes it from the catalog and keeps its files.
    """
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    return existed


def _quote_column(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote(name: str) -> str:
    return ".".join(map(_quote_column, name.split(".")))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
