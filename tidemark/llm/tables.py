"""Tables that a job writes for itself and reads again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import hot_counts, salted_join
from tidemark.session import scratch_path

#: Tables of up to this many short rows are sent to every task.
SMALL_ROWS = 200_000


#: Texts are handed to Python in batches of about this many bytes.  Spark's
#: default of 10,000 rows takes hundreds of MB beside the heap when texts are long.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Run jobs with batches of ``BATCH_BYTES``; the session's own setting is
    put back afterwards."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def stored(table: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``table`` to the shared folder and read it from there.

    What follows does not depend on executors that may be lost, and plans from
    measured sizes.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def sent(table: DataFrame, name: str) -> DataFrame:
    """Store a table of short rows, to be sent to every task in joins if it is
    small; a larger one is joined by a shuffle."""
    table = stored(table, name)
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


#: A key with fewer rows than this is never split over tasks.
HOT_ROWS = 1 << 20


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], *, least: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``rows`` to the stored table ``found``, which has one row
    for each of its ``keys`` and, as ``n``, how many of ``rows`` have it.

    Keys with more than a task's even share of the rows, and at least ``least``,
    are split over several tasks.  There are fewer of them than tasks.
    """
    total = found.agg(F.sum("n")).first()[0] or 0
    hot = hot_counts(found, keys, "n", max(least, total // rows.sparkSession.sparkContext.defaultParallelism))
    found = found.drop("n")
    return rows.join(found, keys) if hot is None else salted_join(rows, found, keys, "inner", hot)


def bit_count(rows: int, most: int, each: int = 64) -> int:
    """Bits of a map of ``rows`` hashes: ``each`` or more for one, at most ``2**most``."""
    return 1 << min(max((each * rows).bit_length(), 18), most)


def likely(table: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows of ``table`` whose ``column`` is in the stored table ``wanted``.

    Where ``wanted`` is too large to be sent to every task, the join shuffles
    ``table``.  So a map of hashed bits, of at most 2**20 rows, goes to every
    task first and stops nearly all other rows there.  When more than some ten
    million values are wanted it stops fewer, and the join alone decides.
    """
    slots = bit_count(wanted.count(), 26) // 64
    hashed = F.xxhash64(column)
    slot, bit = F.pmod(hashed, F.lit(slots)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    marks = wanted.select(slot.alias("__slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    marks = F.broadcast(marks.groupBy("__slot").agg(F.bit_or("bits").alias("__bits")))
    passed = table.join(marks, (slot == F.col("__slot")) & (F.getbit("__bits", bit) == 1), "left_semi")
    return passed.join(wanted, column, "left_semi")


def bit_map(ids: DataFrame, each: int = 64) -> np.ndarray:
    """A bit map of the stored table ``ids`` (one ``long`` column of hashes), for
    :func:`marked`.  It has ``each`` bits or more for an id, and at most 2**27 in
    all (16 MB), however many ids there are."""
    bits = bit_count(ids.count(), 27, each)
    at = F.pmod(F.col(ids.columns[0]), F.lit(bits)) + 1  # Spark numbers the bits from 1
    pages = ids.groupBy(F.bitmap_bucket_number(at).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(bits // 8, dtype=np.uint8).reshape(-1, 4096)
    for page, part in pages.collect():
        out[page - 1] = np.frombuffer(part, dtype=np.uint8)
    return out.ravel()


def marked(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each of ``ids`` may be in the bit map; those in it always are."""
    at = (ids & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
