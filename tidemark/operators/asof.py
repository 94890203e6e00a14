"""As-of join: each row with what was true at its own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import all_keys_present

_TIME, _ROW, _STATE, _SLICE = "__time", "__row", "__state", "__slice"


def time_slices(rows: DataFrame, keys: list[str], time: str, tasks: int) -> DataFrame:
    """Where to cut the time of busy keys: ``keys, __cuts``, an ascending array.

    Only keys with more than an even share of ``rows`` over ``tasks`` are
    listed, with one slice for each such share.  So there are fewer keys than
    tasks, and at most twice as many slices.
    """
    share = max(rows.count() // tasks, 1)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
    places = F.array(*[F.lit(i / tasks) for i in range(1, tasks)] or [F.lit(1.0)])
    busy = rows.select(*keys, time).join(F.broadcast(counts), keys).groupBy(*keys)
    cuts = busy.agg(F.approx_percentile(time, places).alias("cuts"), F.ceil(F.first("n") / share).alias("slices"))

    def needed(_: Column, i: Column) -> Column:
        return F.floor((i + 1) * F.col("slices") / tasks) > F.floor(i * F.col("slices") / tasks)

    return cuts.select(*keys, F.array_sort(F.array_distinct(F.filter("cuts", needed))).alias("__cuts"))


def as_of(
    events: DataFrame,
    changes: DataFrame,
    keys: list[str],
    event_time: str,
    change_time: str,
    attributes: list[str],
    tasks: int,
) -> DataFrame:
    """Add to each event the ``attributes`` of its key's latest change that is
    not later than the event.

    ``keys`` are columns of both sides.  Every event row gives a row; several
    changes of that latest time give one for each different set of attributes,
    and an event without key, time or earlier change gives one with nulls.

    Events and changes are sorted together and the last change is carried
    forward, so the work does not grow with the changes of a key.  Keys with
    more than an even share of the events over ``tasks`` are cut into slices of
    time, each of which starts with the last change before it.
    """
    columns = events.columns
    known = all_keys_present(keys) & F.col(event_time).isNotNull()
    states = (
        changes.where(all_keys_present(keys) & F.col(change_time).isNotNull())
        .groupBy(*keys, F.col(change_time).alias(_TIME))
        .agg(F.collect_set(F.struct(*attributes)).alias(_STATE))
    )
    cuts = F.broadcast(time_slices(events.where(known), keys, event_time, tasks))

    def sliced(rows: DataFrame) -> DataFrame:
        before = F.filter(F.coalesce("__cuts", F.array().cast("array<long>")), lambda cut: cut <= F.col(_TIME))
        return rows.join(cuts, keys, "left").withColumn(_SLICE, F.size(before)).drop("__cuts")

    states = sliced(states)
    # What each slice of a busy key starts with: one row for each slice.
    last = states.groupBy(*keys, _SLICE).agg(F.max_by(_STATE, _TIME).alias(_STATE))
    slices = cuts.select(*keys, F.explode(F.sequence(F.lit(0), F.size("__cuts"))).alias(_SLICE))
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.join(last, [*keys, _SLICE], "left").withColumn(_STATE, F.last(_STATE, ignorenulls=True).over(earlier))
    starts = starts.where(F.col(_STATE).isNotNull()).withColumn(_TIME, F.lit(None).cast("long"))

    rows = events.where(known).select(*keys, F.col(event_time).cast("long").alias(_TIME), F.struct(*columns).alias(_ROW))
    timeline = sliced(rows).unionByName(states, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
    # At equal times changes come before events.
    so_far = Window.partitionBy(*keys, _SLICE).orderBy(F.col(_TIME).asc_nulls_first(), F.col(_ROW).isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = timeline.withColumn(_STATE, F.last(_STATE, ignorenulls=True).over(so_far)).where(F.col(_ROW).isNotNull())
    matched = matched.select(f"{_ROW}.*", F.explode_outer(_STATE).alias(_STATE))
    types = changes.schema

    def taken(state: Column | None) -> list[Column]:
        if state is None:
            return [F.lit(None).cast(types[a].dataType).alias(a) for a in attributes]
        return [state[a].alias(a) for a in attributes]

    unknown = events.where(F.coalesce(~known, F.lit(True)))
    return matched.select(*columns, *taken(F.col(_STATE))).unionByName(unknown.select(*columns, *taken(None)))
