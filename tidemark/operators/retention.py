"""Retention of new devices by first-use day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
UTC8_MS = 8 * 3_600_000


def retention(events: DataFrame, group: str, device: str, time: str, offset_ms: int = UTC8_MS) -> DataFrame:
    """Per ``group`` and cohort day, how many devices are active on each day after.

    A device's cohort is the first day on which it is active in the group.  Days
    are those of ``time`` (epoch milliseconds) moved by ``offset_ms``; events
    that lack one of the three columns do not count.  Returns ``group``,
    ``cohort_day`` (yyyyMMdd), ``day_no`` (0 is the cohort day), ``n_cohort``,
    ``n_devices`` and ``rate``, for days with an active device.

    Events are reduced to a row per device and day before they are shuffled, so
    a busy device weighs no more than a quiet one.
    """
    day = F.floor((F.col(time) + offset_ms) / DAY_MS)
    active = events.select(group, device, day.alias("day")).dropna().distinct()
    first = F.min("day").over(Window.partitionBy(group, device))
    counted = (
        active.withColumn("first_day", first)
        .groupBy(group, "first_day", (F.col("day") - F.col("first_day")).cast("int").alias("day_no"))
        .agg(F.count(F.lit(1)).alias("n_devices"))
    )
    cohort = Window.partitionBy(group, "first_day")
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("first_day").cast("int"))
    return (
        counted.withColumn("n_cohort", F.max(F.when(F.col("day_no") == 0, F.col("n_devices"))).over(cohort))
        .select(
            group,
            F.date_format(date, "yyyyMMdd").cast("int").alias("cohort_day"),
            "day_no",
            "n_cohort",
            "n_devices",
            (F.col("n_devices") / F.col("n_cohort")).alias("rate"),
        )
    )
