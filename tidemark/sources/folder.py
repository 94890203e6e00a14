"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableFolder:
    """Read the tables of one folder by name, optionally with a declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Location of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``; with a schema, no file is opened to discover one."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))
