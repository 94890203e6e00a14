"""Sessions: runs of events with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import all_keys_present, row_digest


def sessions(events: DataFrame, keys: list[str], time: str, gap_ms: int) -> DataFrame:
    """``keys, started, ended, n_events`` of each session of a key.

    A session ends where the next event starts more than ``gap_ms`` later.
    Exact copies of a row count once; rows without key or time are left out.

    Events that start within one span of ``gap_ms`` always belong together, so
    they are counted as one before any sorting.  What is sorted grows with the
    time that a key was active, not with its events.
    """
    span = F.floor(F.col(time) / F.lit(gap_ms)).alias("span")
    rows = events.where(all_keys_present([*keys, time])).select(*keys, time, span, row_digest(events.columns).alias("row"))
    spans = rows.distinct().groupBy(*keys, "span").agg(
        F.min(time).alias("started"), F.max(time).alias("ended"), F.count(F.lit(1)).alias("n_events")
    )
    order = Window.partitionBy(*keys).orderBy("span")
    pause = F.col("started") - F.lag("ended").over(order)
    numbered = spans.withColumn("new", (pause.isNull() | (pause > gap_ms)).cast("long"))
    numbered = numbered.withColumn("session", F.sum("new").over(order))
    return numbered.groupBy(*keys, "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_events").alias("n_events")
    ).drop("session")
