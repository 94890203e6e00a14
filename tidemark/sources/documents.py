"""Document collections.

A collection is addressed by name and read or written through any Spark data
source: a search-engine connector on a cluster (pass its format and options),
or JSON Lines files under a root folder.  Jobs read with a declared schema,
because inferring one from documents sorts the columns, drops fields that are
null everywhere and guesses types; discovery is there for exploring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FILE_FORMATS = {"json", "parquet", "orc", "csv", "text", "avro"}
# Documents as text repeat their field names and take many times the space of a
# table.  One task reads a compressed file, so files are kept short.  A store's
# own options come first.
_TEXT_FORMATS = {"json", "csv", "text"}
_TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}


class DocumentStore:
    """Read, append to and replace named document collections."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "json",
        options: dict[str, str] | None = None,
    ):
        if fmt in _FILE_FORMATS and not root:
            raise ValueError(f"a root folder is needed for {fmt} collections")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self.options = dict(options or {})

    def location(self, name: str) -> str:
        """Path of a file-backed collection, or the connector's resource name."""
        return f"{self.root}/{name}" if self.fmt in _FILE_FORMATS else name

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Scan a collection, with its declared schema or, without one, a
        schema discovered from the documents."""
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.location(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Add documents to a collection; reruns add them again."""
        self._write(df, name, "append")

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the contents of a collection."""
        self._write(df, name, "overwrite")

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        defaults = _TEXT_OPTIONS if self.fmt in _TEXT_FORMATS else {}
        writer = df.write.format(self.fmt).options(**{**defaults, **self.options}).mode(mode)
        if self.fmt == "json":
            # Keep null fields so a reader without a schema still sees them.
            writer = writer.option("ignoreNullFields", "false")
        writer.save(self.location(name))
