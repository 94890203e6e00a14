"""Funnels: how many get through a series of steps, in order and in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import all_keys_present

ASCII_SPACE = " \t\n\x0b\f\r"


def step_number(name: Column, steps: list[str]) -> Column:
    """Place of ``name`` in ``steps``, from 1; 0 for other names.  Case and
    white space around the name do not matter."""
    known = F.array(*[F.lit(s) for s in steps])
    return F.array_position(known, F.lower(F.btrim(name, F.lit(ASCII_SPACE))))


def steps_reached(events: DataFrame, keys: list[str], time: str, event: str, steps: list[str], within: int) -> DataFrame:
    """``keys, reached``: the last step that each key reaches, if any.

    A key reaches a step by one event for it and for each step before it, each
    later than the one before, and the last at most ``within`` after the first.
    Of all such series into an event, the one that began last leaves most time,
    so only its begin is carried forward.

    No series is longer than ``within``, so time is cut into spans of that length
    and each span is judged by itself, with the later steps of the span after
    it.  A key with very many events is thus spread over many tasks.
    """
    rows = events.where(all_keys_present([*keys, time])).select(
        *keys, F.col(time).alias("at"), step_number(F.col(event), steps).alias("step")
    )
    begin = F.col("at") - F.pmod("at", F.lit(within))
    spans = F.when(F.col("step") == 1, F.array(begin)).otherwise(F.array(begin, begin - within))
    rows = rows.where("step > 0").distinct().withColumn("span", F.explode(spans))
    earlier = Window.partitionBy(*keys, "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("began_1", F.when(F.col("step") == 1, F.col("at")))
    for n in range(2, len(steps) + 1):
        began = F.max(f"began_{n - 1}").over(earlier)
        rows = rows.withColumn(f"began_{n}", F.when(F.col("step") == n, began))
    began = F.coalesce(F.lit(None).cast("long"), *[F.col(f"began_{n}") for n in range(1, len(steps) + 1)])
    return rows.where(F.col("at") - began <= within).groupBy(*keys).agg(F.max("step").alias("reached"))


def funnel(reached: DataFrame, group: str, steps: list[str]) -> DataFrame:
    """``group, step_no, step, n_devices, rate``: how many rows of ``reached``
    get to each step, and their share of those at the first."""
    counts = reached.groupBy(group).agg(
        *[F.count(F.when(F.col("reached") >= n, 1)).alias(f"n_{n}") for n in range(1, len(steps) + 1)]
    )
    rows = [
        F.struct(
            F.lit(n).alias("step_no"), F.lit(step).alias("step"), F.col(f"n_{n}").alias("n_devices"),
            (F.col(f"n_{n}") / F.col("n_1")).alias("rate"),
        )
        for n, step in enumerate(steps, 1)
    ]
    return counts.select(group, F.inline(F.array(*rows)))
