"""Keep the k-th largest value per group current while values stream in.

Each micro-batch is first reduced inside every input partition to at most k
values per group (a stateless ``mapInPandas``), so a busy group sends at most
k values per partition to its stateful task.  The stateful step
(``applyInPandasWithState``) keeps the k largest values seen so far per group
and emits the group's current k-th largest (or smallest, with fewer than k)
after every micro-batch that touched it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch"


def partial_top_k(group: str, value: str, k: int):
    """A ``mapInPandas`` function keeping at most k largest values per group.

    The returned function refers only to pandas, so it is shipped to the
    Python workers by value and needs nothing else installed there.
    """

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            pdf = pdf[[group, value]]
            held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            held = (
                held.sort_values([group, value], ascending=[True, False], kind="stable")
                .groupby(group, sort=False)
                .head(k)
            )
        if held is not None and len(held):
            yield held

    return reduce_partition


def kth_state_update(group: str, value: str, k: int):
    """An ``applyInPandasWithState`` function holding the k largest values.

    Like :func:`partial_top_k`, it refers only to pandas and numpy.
    """

    def update(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        held = np.array(state.get[0], dtype="int64") if state.exists else np.empty(0, "int64")
        for pdf in batches:
            vals = pdf[value].to_numpy(dtype="int64")
            held = np.concatenate([held, vals])
            if len(held) > k:
                held = np.sort(held)[::-1][:k]
        held = np.sort(held)[::-1][:k]
        state.update((held.tolist(),))
        yield pd.DataFrame({group: [key[0]], "kth": [int(held.min())]})

    return update


def running_kth_largest(
    values: DataFrame, group: str, value: str, k: int, group_type: str = "int"
) -> DataFrame:
    """A streaming frame of (group, kth) updates, one per touched group per batch."""
    present = values.select(group, value).where(
        F.col(group).isNotNull() & F.col(value).isNotNull()
    )
    schema = present.schema
    reduced = present.mapInPandas(partial_top_k(group, value, k), schema)
    out_schema = StructType.fromDDL(f"{group} {group_type}, kth long")
    state_schema = StructType.fromDDL("vals array<long>")
    return reduced.groupBy(group).applyInPandasWithState(
        kth_state_update(group, value, k),
        out_schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def start_running_kth(
    values: DataFrame,
    group: str,
    value: str,
    k: int,
    target: str,
    checkpoint: str,
    group_type: str = "int",
    available_now: bool = True,
) -> StreamingQuery:
    """Write each micro-batch's updates to ``<target>/batch=<id>``."""
    updates = running_kth_largest(values, group, value, k, group_type)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={int(batch_id)}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_values(spark: SparkSession, target: str, group: str, out: str) -> DataFrame:
    """The latest emitted value per group across all written batches."""
    updates = spark.read.parquet(target)
    return updates.groupBy(group).agg(
        F.max_by(F.col("kth"), F.col(BATCH_COLUMN)).alias(out)
    )
