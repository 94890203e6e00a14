"""Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset; with a schema, no files are opened to discover one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def export_parquet(
    df: DataFrame,
    path: str,
    columns: list[str] | None = None,
    compression: str | None = None,
) -> None:
    """Write ``df`` (or ``columns`` of it, in that order) to a new Parquet folder.

    Fails, writing nothing, when ``path`` already exists.
    """
    out = df.select(*columns) if columns else df
    writer = out.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
