"""Sliding k-event maxima per device, kept current while events stream in.

Positions depend on event time, so a late event shifts the positions of every
later event of its device, but never of the earlier ones.  Each micro-batch
therefore:

1. appends its events (device, order columns, value) to an event folder,
   ``<work>/events/batch=<id>/bucket=<hash of device>``;
2. finds, per device it touched, the earliest new event in the device's order;
3. reads back the stored events of the touched devices' buckets only, counts
   those before that point (an aggregation, no sort) and takes the last k - 1
   of them as a halo (a top-k, limited on the map side);
4. runs only the halo and the events from that point on through the batch
   sliding-max operator (bounded tasks even for a busy device) and numbers
   the windows from the count before;
5. writes those windows to ``<work>/results/batch=<id>``.

A window's current value is the one from the latest batch that wrote its
(device, position).  Every folder is replaced when its batch is replayed, so
retries are idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.ranking import sliding_max

BATCH_COLUMN = "batch"
BUCKET_COLUMN = "bucket"
# Stored events are split into this many folders by a hash of the device, so
# a micro-batch reads back only the folders of the devices it touched.
EVENT_BUCKETS = 64
_KEY = "__order_key"
_FROM = "__from"
_BEFORE = "__before"
_HALO = "__halo"
_LOCAL = "__local"


def recompute_tail(
    stored: DataFrame,
    new: DataFrame,
    group: str,
    order: list[Column],
    order_cols: list[str],
    value: str,
    k: int,
    out: str,
) -> DataFrame:
    """Windows of every touched group from the first position new rows shift.

    ``stored`` holds all rows so far (including ``new``); both carry
    ``group``, ``order_cols`` and ``value``.  ``order`` must sort ascending on
    ``order_cols`` with nulls first, so that it agrees with the struct of those
    columns.
    """
    key = F.struct(*[F.col(c) for c in order_cols])
    carried = [group, *order_cols] + ([] if value in order_cols else [value])
    starts = new.groupBy(group).agg(F.min(key).alias(_FROM))
    mine = stored.join(starts, on=group, how="inner").withColumn(_KEY, key)
    earlier = mine.where(F.col(_KEY) < F.col(_FROM))
    before = earlier.groupBy(group).agg(F.count(F.lit(1)).alias(_BEFORE))
    last = Window.partitionBy(group).orderBy(F.col(_KEY).desc())
    halo = (
        earlier.withColumn("__r", F.row_number().over(last))
        .where(F.col("__r") <= k - 1)
        .select(*carried, F.lit(True).alias(_HALO))
    )
    tail = mine.where(F.col(_KEY) >= F.col(_FROM)).select(
        *carried, F.lit(False).alias(_HALO)
    )
    # The segment (halo, then tail) goes through the batch operator, so even a
    # busy device's tail is windowed in bounded blocks.  Its windows never end
    # on a halo row: with a full halo of k - 1 rows the first full window ends
    # on the first tail row, and with a shorter one the device has no earlier
    # full window.  Local positions are then shifted by the rows before.
    windows = sliding_max(
        halo.unionByName(tail).drop(_HALO), [group], order, value, k, out=out, seq=_LOCAL
    )
    shifted = windows.join(before, on=group, how="left").withColumn(
        _BEFORE, F.coalesce(F.col(_BEFORE), F.lit(0))
    )
    # The halo holds min(k - 1, before) rows, numbered first.
    n_halo = F.least(F.col(_BEFORE), F.lit(k - 1))
    seq = F.col(_BEFORE) - n_halo + F.col(_LOCAL)
    return shifted.select(group, seq.cast("long").alias("seq"), out)


def start_sliding_max_stream(
    spark: SparkSession,
    events: DataFrame,
    group: str,
    order: list[Column],
    order_cols: list[str],
    value: str,
    k: int,
    work: str,
    checkpoint: str,
    out: str = "max_value",
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain sliding maxima of ``value`` over k consecutive events per group.

    ``order_cols`` are the plain columns that ``order`` sorts by, ascending
    with nulls first; ``value`` should be the last of them when ties must
    never change a result.
    """
    kept = [group, *[c for c in order_cols if c != value], value]
    present = F.col(group).isNotNull() & F.col(value).isNotNull()
    for c in order_cols[:1]:
        present = present & F.col(c).isNotNull()
    stream = events.select(*kept).where(present)
    stored_schema: StructType = stream.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        if batch.isEmpty():  # every row lacked a device, time or value
            return
        folder = f"{work}/events/{BATCH_COLUMN}={batch_id}"
        bucket = F.pmod(F.xxhash64(F.col(group)), F.lit(EVENT_BUCKETS)).cast("int")
        batch.withColumn(BUCKET_COLUMN, bucket).write.mode("overwrite").partitionBy(
            BUCKET_COLUMN
        ).parquet(folder)
        new = spark.read.schema(stored_schema).parquet(folder).select(*kept)
        # Only the buckets of the devices this batch touched are read back.
        touched_buckets = [
            int(r[0])
            for r in spark.read.parquet(folder).select(BUCKET_COLUMN).distinct().collect()
        ]
        touched = new.select(group).distinct()
        stored = (
            spark.read.parquet(f"{work}/events")
            .where(
                (F.col(BATCH_COLUMN) <= F.lit(batch_id))
                & F.col(BUCKET_COLUMN).isin(touched_buckets)
            )
            .select(*kept)
            .join(touched, on=group, how="left_semi")
        )
        # The touched devices' events are read three times (count before,
        # halo, tail); keep them for the duration of the batch.
        stored = stored.persist()
        try:
            result = recompute_tail(stored, new, group, order, order_cols, value, k, out)
            result.write.mode("overwrite").parquet(
                f"{work}/results/{BATCH_COLUMN}={batch_id}"
            )
        finally:
            stored.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_results(spark: SparkSession, work: str, group: str, out: str) -> DataFrame:
    """Each window's value from the latest batch that wrote it; no rows while no
    batch had a usable event."""
    schema = f"{group} long, seq long, {out} long, {BATCH_COLUMN} int"
    try:
        results = spark.read.parquet(f"{work}/results")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        results = spark.createDataFrame([], schema)
    return results.groupBy(group, "seq").agg(
        F.max_by(F.col(out), F.col(BATCH_COLUMN)).alias(out)
    )
