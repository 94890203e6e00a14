"""Keyed tables: layout, validated inserts, copies and compaction.

A keyed table is a Parquet catalog table whose primary key and layout are
recorded in its table properties.  Layouts:

* hash: level 1 puts each row in folder ``pmod(xxhash64(c1), n1)`` of a
  layout column, level 2 buckets the files by ``c2`` into ``n2`` buckets,
  sorted by the key.  A lookup on ``c1`` computes the folder of its value and
  reads only that folder.
* range: files hold sorted, non-overlapping key ranges.

The primary key is enforced on insert by counting keys (and joining to the
rows already stored) before anything is written; this assumes one writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.functions import all_keys_present, any_key_missing, row_digest
from tidemark.operators.audits import key_violations
from tidemark.sources.storage import OwnFolders
from tidemark.sources.warehouse import (
    append_by_position,
    create_empty_table,
    create_view,
    drop_table,
    overwrite_rows,
    rename_table,
    table_exists,
    table_properties,
)

KEY_PROPERTY = "tidemark.primary_key"
HASH_PROPERTY = "tidemark.hash_layout"


class KeyViolation(ValueError):
    """Rows cannot be inserted under the primary key."""

    def __init__(self, violations: list):
        self.violations = violations
        super().__init__(f"{len(violations)} key values violate the primary key")


def hash_group_column(column: str) -> str:
    """Name of the layout column that holds the level-1 hash group of ``column``."""
    return f"{column}_hash"


def hash_group(value: Column, groups: int) -> Column:
    """The level-1 hash group of a value; cast lookups to the column type first."""
    return F.pmod(F.xxhash64(value), F.lit(groups)).cast("int")


def create_hash_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    keys: list[str],
    level1: tuple[str, int],
    level2: tuple[str, int],
) -> None:
    """Create an empty keyed table with two independent hash levels.

    Readers of ``name`` see exactly the columns of ``schema``; the rows lie in
    ``rows_table(name)``, which has the layout column besides.  Fails, creating
    nothing, when ``name`` exists.
    """
    if table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    col1, n1 = level1
    col2, n2 = level2
    layout = StructType(
        list(schema.fields) + [StructField(hash_group_column(col1), IntegerType(), True)]
    )
    properties = {
        KEY_PROPERTY: ",".join(keys),
        HASH_PROPERTY: f"{col1}:{n1};{col2}:{n2}",
    }
    create_empty_table(
        spark,
        rows_table(name),
        layout,
        path,
        partition_by=[hash_group_column(col1)],
        bucket_by=(n2, [col2]),
        sort_by=keys,
        properties=properties,
    )
    create_view(spark, name, rows_table(name), schema.fieldNames(), properties)


def hash_levels(spark: SparkSession, name: str) -> list[tuple[str, int]]:
    """The (column, groups) hash levels recorded on a keyed table."""
    spec = table_properties(spark, name)[HASH_PROPERTY]
    out = []
    for part in spec.split(";"):
        col, n = part.split(":")
        out.append((col, int(n)))
    return out


def primary_key(spark: SparkSession, name: str) -> list[str]:
    """The primary key columns recorded on a keyed table."""
    return table_properties(spark, name)[KEY_PROPERTY].split(",")


def rows_table(name: str) -> str:
    """Name of the table that stores the rows of the hash-laid-out table ``name``."""
    return f"{name}__rows"


def _has_hash(spark: SparkSession, name: str) -> bool:
    return HASH_PROPERTY in table_properties(spark, name)


def write_hashed(spark: SparkSession, df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Append rows to a hash-laid-out table, computing the layout column, or
    replace all its rows.

    Rows are first brought together by hash group and bucket, so the number of
    files does not grow with the number of write tasks; a group too big for one
    task is split.
    """
    (col1, n1), (col2, n2) = hash_levels(spark, name)
    group = hash_group_column(col1)
    placed = df.select(
        *spark.table(name).columns,
        hash_group(F.col(col1), n1).alias(group),
        F.pmod(F.hash(col2), F.lit(n2)).alias("__bucket"),
    )
    placed = placed.hint("rebalance", group, "__bucket").drop("__bucket")
    if overwrite:
        overwrite_rows(placed, rows_table(name))
    else:
        append_by_position(placed, rows_table(name))


def stored_near(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Rows of a hash-laid-out table in the hash groups that ``df`` touches.

    There are at most as many groups as the table has, so they are named in the
    plan and the scan skips all other folders.
    """
    (col1, n1), _ = hash_levels(spark, name)
    stored, group = spark.table(rows_table(name)), hash_group_column(col1)
    own = hash_group(F.col(col1).cast(stored.schema[col1].dataType), n1)
    touched = [row[0] for row in df.select(own.alias(group)).distinct().collect()]
    return stored.where(F.col(group).isin(touched)).drop(group)


def lookup_hashed(spark: SparkSession, name: str, value) -> DataFrame:
    """Rows whose level-1 column equals ``value``, reading only its hash folder."""
    (col1, n1), _ = hash_levels(spark, name)
    table = spark.table(rows_table(name))
    typed = F.lit(value).cast(table.schema[col1].dataType)
    return table.where(
        (F.col(hash_group_column(col1)) == hash_group(typed, n1)) & (F.col(col1) == typed)
    ).drop(hash_group_column(col1))


def insert_keyed(
    spark: SparkSession, df: DataFrame, name: str, keys: list[str] | None = None
) -> DataFrame:
    """Insert all rows under the table's primary key, or none.

    Returns the violations found (empty when the rows were inserted).  A null
    key part, a key carried by two incoming rows, or a key already stored are
    violations; then nothing is written.
    """
    keys = keys or primary_key(spark, name)
    existing = spark.table(name)
    hashed = _has_hash(spark, name)
    problems = key_violations(df, keys, stored_near(spark, df, name) if hashed else existing)
    found = problems.limit(1).collect()
    if found:
        return problems
    if hashed:
        write_hashed(spark, df, name)
    else:
        append_by_position(df.select(*existing.columns), name)
    return problems.limit(0)


def build_keyed_table(
    source: DataFrame,
    name: str,
    path: str,
    rejected_path: str,
    keys: list[str],
    version: str,
    level1: tuple[str, int],
    level2: tuple[str, int],
) -> None:
    """Build a keyed table from rows that may hold several versions of a key.

    Each key gets its row with the greatest ``version`` (null is the oldest);
    exact copies count as one.  Where different rows share it the key is in
    conflict and gets none.  Those rows, and rows with a null key part, go to a
    Parquet folder with a ``reason``.  Fails, changing nothing, when ``name``
    exists.
    """
    spark = source.sparkSession
    create_hash_table(spark, name, source.schema, path, keys, level1, level2)
    latest, rejected = latest_versions(source, keys, version)
    write_hashed(spark, latest, name)
    rejected.write.parquet(rejected_path)


def latest_versions(source: DataFrame, keys: list[str], version: str) -> tuple[DataFrame, DataFrame]:
    """The latest row of each key, and the rows that cannot be used, with a
    ``reason``: see :func:`build_keyed_table`.

    One aggregation, combined before the shuffle, finds the latest row and both
    the greatest and the least digest among the latest; they differ only in a
    conflict.
    """
    columns, digest = source.columns, row_digest(source.columns)
    marked = source.where(all_keys_present(keys)).select(
        *keys,
        F.struct(F.col(version).alias("v"), digest["a"].alias("a"), digest["b"].alias("b")).alias("up"),
        F.struct(F.col(version).alias("v"), F.bitwise_not(digest["a"]).alias("a"), F.bitwise_not(digest["b"]).alias("b")).alias("down"),
        F.struct(*columns).alias("row"),
    )
    found = marked.groupBy(*keys).agg(F.max_by("row", "up").alias("row"), F.max("up").alias("up"), F.max("down").alias("down"))
    alike = (F.col("up.a") == F.bitwise_not("down.a")) & (F.col("up.b") == F.bitwise_not("down.b"))
    tied = found.where(~alike).select(*keys, F.col("up.v").alias("__latest"))
    tied = source.join(tied, keys).where(F.col(version).eqNullSafe(F.col("__latest")))
    nulls = source.where(any_key_missing(keys)).select("*", F.lit("null_key").alias("reason"))
    return found.where(alike).select("row.*"), nulls.unionByName(tied.select(*columns, F.lit("conflict").alias("reason")))


def merge_keyed(spark: SparkSession, name: str, updates: DataFrame, version: str, rejected_path: str) -> None:
    """Bring a keyed table up to date: the latest row of each key in ``updates``
    replaces the stored one if its ``version`` is greater.

    Unusable rows of ``updates`` go to ``rejected_path`` with a ``reason``.
    Merging the same rows again changes nothing.
    """
    keys, stored = primary_key(spark, name), spark.table(name)
    latest, rejected = latest_versions(updates.select(*stored.columns), keys, version)
    rejected.write.parquet(rejected_path)
    both = stored.withColumn("__stored", F.lit(1)).unionByName(latest.withColumn("__stored", F.lit(0)))
    best = F.max_by(F.struct(*stored.columns), F.struct(version, "__stored"))
    merged = both.groupBy(*keys).agg(best.alias("row")).select("row.*")
    # The table is read to its end before its rows are replaced.
    own = OwnFolders(spark)
    merged, folder = own.store(merged, "merged")
    write_hashed(spark, merged, name, overwrite=True)
    own.remove(folder)


def copy_keyed_table(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    path: str,
    keys: list[str],
) -> None:
    """Copy a table's schema and rows into a new keyed table.

    Keys are validated first; on a null or repeated key no table is created.
    Fails when ``name`` exists.
    """
    if table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    problems = key_violations(source, keys).limit(1).collect()
    if problems:
        raise KeyViolation(problems)
    create_empty_table(
        spark, name, source.schema, path, properties={KEY_PROPERTY: ",".join(keys)}
    )
    append_by_position(source, name)


def write_range_layout(df: DataFrame, path: str, keys: list[str], files: int) -> None:
    """Write ``df`` as at most ``files`` files with sorted, disjoint key ranges.

    Range bounds come from sampling the keys, so busy key ranges get split
    evenly; equal keys always land in the same file.
    """
    cols = [F.col(k) for k in keys]
    (
        df.repartitionByRange(files, *cols)
        .sortWithinPartitions(*cols)
        .write.mode("errorifexists")
        .parquet(path)
    )


# Compaction defaults: compact a partition once it holds this many files, and
# aim for files of about this size.  One task sorts a whole file, and its rows
# take several times that while they are moved.
COMPACT_MIN_FILES = 4
COMPACT_FILE_BYTES = 128 << 20


def file_stats(spark: SparkSession, df: DataFrame) -> tuple[int, int, int]:
    """(files, bytes, most files in one partition folder) of a file-based frame.

    Sizes come from the ``binaryFile`` source's ``length`` column, so file
    contents are never read.
    """
    paths = df.inputFiles()
    if not paths:
        return 0, 0, 0
    sizes = spark.read.format("binaryFile").load(paths).select("path", "length")
    folder = F.regexp_extract(F.col("path"), "^(.*)/[^/]*$", 1)
    row = (
        sizes.groupBy(folder.alias("folder"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"))
        .agg(F.sum("n").alias("n"), F.sum("b").alias("b"), F.max("n").alias("most"))
        .first()
    )
    return int(row["n"]), int(row["b"] or 0), int(row["most"] or 0)


def needs_compaction(spark: SparkSession, name: str, min_files: int = COMPACT_MIN_FILES) -> bool:
    """True when some partition folder of ``name`` holds ``min_files`` or more files."""
    return file_stats(spark, spark.table(name))[2] >= min_files


def compact_table(
    spark: SparkSession,
    name: str,
    staging_path: str,
    sort_keys: list[str],
    partition_by: list[str] | None = None,
    files: int | None = None,
    target_file_bytes: int = COMPACT_FILE_BYTES,
) -> str:
    """Rewrite table ``name`` as a few sorted files and swap it in.

    The rows are range-partitioned on (partition columns, sort keys) and
    sorted within each file, written to a staging table, and swapped in by
    renaming the live table aside, renaming the staging table to the live
    name and dropping the old one.  If an earlier run stopped between the two
    renames, its swap is finished instead.  Without ``files``, the count of output
    ranges is the table size over ``target_file_bytes`` (at least one per
    partition value is written by the range split).  Returns the name the
    staging table had.
    """
    staging = f"{name}__compact"
    aside = f"{name}__old"
    if not table_exists(spark, name) and table_exists(spark, aside):
        # An earlier run stopped between the renames, when its staging table
        # was complete.
        if rename_table(spark, staging, name):
            drop_table(spark, aside)
            return staging
        rename_table(spark, aside, name)
    drop_table(spark, staging)
    current = spark.table(name)
    if files is None:
        _, size, _ = file_stats(spark, current)
        files = max(1, -(-size // target_file_bytes))
    width = files
    order = [F.col(c) for c in (partition_by or []) + sort_keys]
    writer = (
        current.repartitionByRange(width, *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("path", staging_path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    drop_table(spark, aside)
    rename_table(spark, name, aside)
    rename_table(spark, staging, name)
    drop_table(spark, aside)
    return staging
