"""Keep the snapshot ring current from a change feed read as a stream.

Every feed row is a change (no mark filter, late rows apply).  A streaming
aggregation keeps, per key, the change with the greatest (processing time,
change time, feed position); in update mode each micro-batch emits the current
winner of every key it touched.  ``foreachBatch`` then writes the next ring
slot (winners plus the old slot's rows for other keys, without duplicates)
and appends a commit row that records the batch id, so a replayed batch is
recognised and skipped.  If another commit, such as a rewind, comes first, the
batch is applied anew to the slot that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.ring import CommitLog, SnapshotRing, commit_slot
from tidemark.plans.sync import merge_delta
from tidemark.schemas import DEVICE_KEY

_ROW = "__row"
_RANK = "__rank"


def latest_changes(
    feed: DataFrame,
    keys: list[str],
    columns: list[str],
    ordering: list[str],
) -> DataFrame:
    """Streaming frame of the winning change per key (``columns`` + ``ordering``)."""
    carried = columns + [c for c in ordering if c not in columns]
    payload = F.struct(*[F.col(c) for c in carried])
    rank = F.struct(*[F.col(c) for c in ordering])
    return (
        feed.select(*keys, payload.alias(_ROW), rank.alias(_RANK))
        .groupBy(*keys)
        .agg(F.max_by(F.col(_ROW), F.col(_RANK)).alias(_ROW))
        .select(*[F.col(f"{_ROW}.{c}").alias(c) for c in carried])
    )


def start_change_stream(
    spark: SparkSession,
    feed: DataFrame,
    ring: SnapshotRing,
    log: CommitLog,
    checkpoint: str,
    ordering: list[str],
    cursor_col: str = "process_time",
    keys: list[str] = DEVICE_KEY,
    stream_name: str = "changes",
    available_now: bool = True,
    every_seconds: int = 30,
) -> StreamingQuery:
    """Apply the change feed to ``ring``, one slot and one commit per batch.

    ``ordering`` lists the columns that pick the winning change of a key,
    most significant first (for example processing time, change time and
    feed position); it must include ``cursor_col``.
    """
    ring.log = log
    columns = ring.columns
    winners = latest_changes(feed, keys, columns, ordering)
    # Commits name the stream and its checkpoint, so batch ids of a stream
    # started afresh never match those of an earlier one.
    tag = f"stream:{stream_name}:{checkpoint}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        if log.has_batch(batch_id, tag):
            return
        batch = batch.persist()
        try:
            top = batch.agg(
                F.max(cursor_col).alias("m"), F.count(F.lit(1)).alias("n")
            ).first()
            if top["n"] == 0:
                return
            committed = None
            while committed is None:
                cur = log.latest()
                old = ring.read_slot(cur.slot) if cur.committed else ring.empty()
                owned = (not cur.committed) or ring.owns(cur.slot)
                merged = merge_delta(batch, old, keys, columns, old_is_distinct=owned)
                mark = cur.mark if top["m"] is None else max(cur.mark, int(top["m"]))
                committed = commit_slot(ring, log, merged, cur, mark, tag, batch_id)
        finally:
            batch.unpersist()

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(every_seconds)} seconds")
    return writer.start()
