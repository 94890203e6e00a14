"""Enrich events as they arrive and append them to the wide collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.loads import enrich_events
from tidemark.schemas import ENRICH_ATTRIBUTES

BATCH_COLUMN = "batch"


def start_enrich_stream(
    events: DataFrame,
    profiles: DataFrame,
    target: str,
    checkpoint: str,
    keys: list[str] | None = None,
    attributes: list[str] = ENRICH_ATTRIBUTES,
    available_now: bool = True,
    every_seconds: int = 30,
) -> StreamingQuery:
    """Enrich each micro-batch of the ``events`` stream with static ``profiles``.

    Every micro-batch is joined with the same skew-aware join as the batch
    job and written to its own folder ``<target>/batch=<id>``, replacing that
    folder.  A micro-batch replayed after a failure therefore rewrites its own
    rows instead of appending them twice, and the checkpoint makes a restart
    continue after the last finished batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read more than once (size checks, then the join).
        batch = batch.persist()
        try:
            out = enrich_events(batch, profiles, keys, attributes)
            out.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={int(batch_id)}")
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(every_seconds)} seconds")
    return writer.start()


def read_collection(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """All rows appended so far, without the batch folder column."""
    return spark.read.parquet(target).select(*[F.col(c) for c in columns])
