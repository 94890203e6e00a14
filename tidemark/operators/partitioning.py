"""Task-count guards for row-wise work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when its input is split into fewer.

    A dataset stored as a few large row groups scans as a few tasks, and
    every row-wise step after it (joins to broadcast tables, projections,
    writes) would stay on those tasks.  Inputs already split wider are
    returned unchanged, so on large data this adds no shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # no partition count to inspect (for example Spark Connect)
        return df
    if current >= target:
        return df
    return df.repartition(target)
