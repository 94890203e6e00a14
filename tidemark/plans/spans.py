"""Life spans of row versions in a source that is synced tick by tick.

Over a series of sync ticks every version of a row enters the source at one tick
and leaves it when its key changes again.  It enters the snapshot while the
tick's mark lets it through, and stays there until its key next gets a row in.
These spans follow from the changes alone, so what each tick reads, writes and
misses is known without running the ticks, and any slot can be written from them.

Ticks are numbered from 1.  The source of a tick holds, for each key, every
different row with its greatest change time until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import row_digest


def life_spans(
    changes: DataFrame,
    keys: list[str],
    columns: list[str],
    tick: Column,
    marks: list[int],
    changed_at: str,
    filter_col: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """One row for each version of a row (``columns``) and the ticks it spans.

    ``marks`` has the mark that each tick filters with, in ascending order.
    ``first`` to ``source_last`` is its time in the source, to ``delta_last``
    the ticks that take it, and to ``slot_last`` its time in the snapshot; a span
    that ends before ``first`` is empty.  Rows of ``start``, the snapshot before
    the first tick, are in no source and have ``first`` 0.
    """
    ticks = len(marks)
    dated = changes.select(*columns, changed_at, tick.alias("first"))
    tops = dated.groupBy(*keys, "first").agg(F.max(changed_at).alias(changed_at))
    latest = dated.join(tops, [*keys, "first", changed_at]).select(*columns, "first").distinct()

    # Marks only grow, so a row passes until the last mark that it reaches.
    reached = F.size(F.filter(F.array(*map(F.lit, marks)), lambda mark: mark <= F.col(filter_col)))
    later = Window.partitionBy(*keys).orderBy("first").rangeBetween(1, Window.unboundedFollowing)
    replaced = F.coalesce(F.min("first").over(later), F.lit(ticks + 1))
    spans = latest.withColumn("source_last", replaced - 1)
    passed = F.least(F.when(F.col(filter_col).isNull(), 0).otherwise(reached), F.col("source_last"))
    spans = spans.withColumn("delta_last", F.greatest(passed, F.col("first") - 1))
    taken = F.col("delta_last") >= F.col("first")
    spans = spans.withColumn("__next", F.coalesce(F.min(F.when(taken, F.col("first"))).over(later), F.lit(ticks + 1)))
    longest = F.max("delta_last").over(Window.partitionBy(*keys, "first"))
    stays = taken & (F.col("delta_last") == longest)
    spans = spans.withColumn("slot_last", F.when(stays, F.col("__next") - 1).otherwise(F.col("delta_last"))).drop("__next")
    if start is None:
        return spans
    entered = spans.where(taken).groupBy(*keys).agg(F.min("first").alias("__entered"))
    old = start.select(*columns).distinct().join(entered, keys, "left")
    none = F.lit(-1)
    old = old.select(
        *columns, F.lit(0).alias("first"), none.alias("source_last"), none.alias("delta_last"),
        (F.coalesce("__entered", F.lit(ticks + 1)) - 1).alias("slot_last"),
    )
    return spans.unionByName(old)


def _per_tick(changes: DataFrame, ticks: int, names: list[str]) -> DataFrame:
    """Running sums of ``at, name, change`` rows: one row for each tick."""
    summed = changes.where(F.col("at").between(0, ticks)).groupBy("at").pivot("name", names).agg(F.sum("change"))
    every = changes.sparkSession.range(ticks + 1).select(F.col("id").alias("at"))
    # One row for each tick, so this window is small.
    until = Window.partitionBy(F.lit(0)).orderBy("at")
    running = [F.coalesce(F.sum(name).over(until), F.lit(0)).alias(name) for name in names]
    return every.join(summed, "at", "left").select(F.col("at").alias("tick"), *running).where("tick > 0")


def _span(name: str, first: Column, last: Column) -> Column:
    """Entry and exit of a span, as changes of the count ``name``."""
    steps = [F.struct(at.cast("long").alias("at"), F.lit(name).alias("name"), F.lit(by).alias("change")) for at, by in ((first, 1), (last + 1, -1))]
    return F.when(last >= first, F.array(*steps)).otherwise(F.array().cast("array<struct<at:bigint,name:string,change:int>>"))


def _by_content(spans: DataFrame, columns: list[str]) -> DataFrame:
    """All spans of each different row, as one short array."""
    lived = F.struct("first", "source_last", "delta_last", "slot_last")
    return spans.select(row_digest(columns).alias("row"), lived.alias("lived")).groupBy("row").agg(F.collect_list("lived").alias("lived"))


def compare_with_source(spans: DataFrame, columns: list[str], ticks: int) -> DataFrame:
    """Per tick: rows of the source and of the snapshot, and those of each that
    the other lacks (``n_source, n_slot, n_missing, n_stale``)."""
    both = F.transform(
        "lived",
        lambda a: F.flatten(F.transform("lived", lambda b: _span("both", F.greatest(a["first"], b["first"]), F.least(a["source_last"], b["slot_last"])))),
    )
    own = F.transform("lived", lambda a: F.concat(_span("source", a["first"], a["source_last"]), _span("slot", a["first"], a["slot_last"])))
    steps = _by_content(spans, columns).select(F.explode(F.flatten(F.concat(both, own))).alias("step")).select("step.*")
    counts = _per_tick(steps, ticks, ["source", "slot", "both"])
    return counts.select(
        "tick", F.col("source").alias("n_source"), F.col("slot").alias("n_slot"),
        (F.col("source") - F.col("both")).alias("n_missing"), (F.col("slot") - F.col("both")).alias("n_stale"),
    )


def write_costs(spans: DataFrame, columns: list[str], ticks: int) -> DataFrame:
    """Per tick: rows taken from the source, rows of the new slot, and those of
    them that the slot before lacks (``n_delta, n_written, n_changed``)."""
    own = F.transform("lived", lambda a: F.concat(_span("delta", a["first"], a["delta_last"]), _span("slot", a["first"], a["slot_last"])))
    # A row that ends at one tick and starts again at the next has not changed.
    entered = F.filter("lived", lambda a: (a["slot_last"] >= a["first"]) & ~F.exists("lived", lambda b: (b["slot_last"] >= b["first"]) & (b["slot_last"] + 1 == a["first"])))
    new = F.transform(entered, lambda a: _span("changed", a["first"], a["first"]))
    steps = _by_content(spans, columns).select(F.explode(F.flatten(F.concat(own, new))).alias("step")).select("step.*")
    counts = _per_tick(steps, ticks, ["delta", "slot", "changed"])
    return counts.select("tick", F.col("delta").alias("n_delta"), F.col("slot").alias("n_written"), F.col("changed").alias("n_changed"))


def slot_rows(spans: DataFrame, columns: list[str], slots: dict[int, int], slot_column: str) -> DataFrame:
    """Rows of the snapshots after the given ticks, with the slot of each."""
    number = F.create_map(*[F.lit(x) for pair in slots.items() for x in pair])
    held = F.filter(F.array(*map(F.lit, slots)), lambda tick: tick.between(F.col("first"), F.col("slot_last")))
    return spans.select(*columns, F.explode(held).alias("__tick")).select(*columns, number[F.col("__tick")].alias(slot_column))
