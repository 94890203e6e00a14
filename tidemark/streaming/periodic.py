"""Run a job on a fixed period with a Structured Streaming trigger.

A ``rate-micro-batch`` source emits one row per micro-batch; the rows
themselves are never read.  Each micro-batch calls the job with its batch id
through ``foreachBatch``, and the checkpoint records which batches finished, so
a restarted query resumes with the next batch.  Jobs receive the batch id so
they can skip a batch they already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_periodic(
    spark: SparkSession,
    job: Callable[[int], object],
    checkpoint: str,
    every_seconds: int = 30,
    once: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start calling ``job(batch_id)`` every ``every_seconds`` seconds.

    With ``once=True`` a single tick runs and the query stops by itself.
    """
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def tick(_: DataFrame, batch_id: int) -> None:
        job(int(batch_id))

    writer = clock.writeStream.foreachBatch(tick).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(every_seconds)} seconds")
    return writer.start()


def run_once(spark: SparkSession, job: Callable[[int], object], checkpoint: str) -> None:
    """Run one tick of a periodic job and wait for it."""
    query = start_periodic(spark, job, checkpoint, once=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
