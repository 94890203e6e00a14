"""Backfill the snapshot ring by replaying a change feed one tick per day.

For each day d (in a fixed UTC offset) from the day of the earliest to the day
of the latest change, a tick runs whose source holds, per key, the change with
the greatest processing time before the end of d.  Ticks use the usual rule:
the delta is the source rows whose change time is at least the current mark,
the new slot keeps old rows whose key is not in the delta, and the new mark is
the greatest processing time of the source.

Rather than running the ticks one after another, the replay is computed as one
set of joins and aggregations:

* the source of day d holds, for each key, its last change within the latest
  day <= d that has a change of that key (its *version* of that day);
* the mark of the first day is the cursor's, and of every later day the
  greatest processing time of all changes before it; from the second day on
  marks never decrease, so a version that misses the mark on its own day
  misses it on every later day until it is replaced;
* the second day's mark may lie below the cursor's, so a version of the first
  day that misses the first mark gets in on the second day if it meets that
  day's mark and the key has not changed again by then;
* a key's rows in the slot of day d are therefore its latest version from a
  day <= d that met that day's mark, or, if there is none, the key's rows of
  the starting slot.

Only the last ``slots`` days survive in the ring, so only those slots are
written, in one job; one commit row per day is appended after the write.  If
another commit comes first, the replay starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import all_keys_present, any_key_missing
from tidemark.operators.latest import latest_per_key
from tidemark.plans.ring import CommitLog, SnapshotRing
from tidemark.schemas import DEVICE_KEY, SLOT_COLUMN

DAY_MS = 86_400_000
# Offset of the business day from UTC: days run in UTC+8.
DAY_OFFSET_MS = 8 * 3_600_000

_DAY = "__day"
_MARK = "__mark"
_NEXT = "__next_day"
_FIRST = "__first_day"
_SLOT_DAY = "__slot_day"


def day_of(ms_col: str) -> F.Column:
    """The business day number of an epoch-millisecond column."""
    return F.floor((F.col(ms_col) + F.lit(DAY_OFFSET_MS)) / F.lit(DAY_MS)).cast("long")


def replay_by_day(
    spark: SparkSession,
    changes: DataFrame,
    ring: SnapshotRing,
    log: CommitLog,
    order_cols: list[str],
    keys: list[str] = DEVICE_KEY,
    change_col: str = "lastsessiontime",
    cursor_col: str = "process_time",
) -> int | None:
    """Replay ``changes`` day by day into ``ring``; returns the last slot written.

    ``order_cols`` are columns of ``changes`` giving each change's position in
    the feed; they break ties between changes of one key with equal
    processing time (later wins).
    Returns None, writing nothing, when the feed is empty.
    """
    ring.log = log
    cur = log.latest()
    columns = ring.columns
    dated = changes.withColumn(_DAY, day_of(cursor_col))
    day_tops = dated.groupBy(_DAY).agg(F.max(cursor_col).alias("__top")).collect()
    if not day_tops:
        return None
    top_by_day = {int(r[_DAY]): int(r["__top"]) for r in day_tops}
    first, last = min(top_by_day), max(top_by_day)
    after = _after_marks(list(range(first, last + 1)), top_by_day)
    # The mark a day's tick filters with is the mark left by the day before.
    marks = [(first, cur.mark)] + [(d + 1, m) for d, m in after[:-1]]
    day_marks = spark.createDataFrame(marks, f"{_DAY} long, {_MARK} long")
    # Only the last days' slots survive in the ring, so only those are built.
    kept_days = [d for d, _ in after][-ring.slots:]
    kept = F.array(*[F.lit(d).cast("long") for d in kept_days])

    def slot_of(day: F.Column) -> F.Column:
        return F.pmod(F.lit(cur.slot + 1 - first) + day, F.lit(ring.slots)).cast("int")

    versions = latest_per_key(
        dated.select(*columns, cursor_col, _DAY, *order_cols),
        keys + [_DAY],
        [F.col(cursor_col), *[F.col(c) for c in order_cols]],
        columns + [_DAY],
    )
    if len(marks) > 1 and marks[1][1] < cur.mark:
        following = F.lead(_DAY).over(Window.partitionBy(*keys).orderBy(_DAY))
        waits = (
            (F.col(_DAY) == F.lit(first))
            & (F.col(change_col) < F.lit(cur.mark))
            & (F.col(_NEXT).isNull() | (F.col(_NEXT) > F.lit(first + 1)))
        )
        versions = (
            versions.withColumn(_NEXT, following)
            .withColumn(_DAY, F.when(waits, F.lit(first + 1)).otherwise(F.col(_DAY)))
            .drop(_NEXT)
        )
    qualified = versions.join(F.broadcast(day_marks), on=_DAY).where(
        F.col(change_col) >= F.col(_MARK)
    )
    # Versions per key are at most one per day, so this window stays small.
    by_key = Window.partitionBy(*keys).orderBy(_DAY)
    qualified = qualified.withColumn(_NEXT, F.lead(_DAY).over(by_key))
    holds = F.filter(
        kept,
        lambda d: (d >= F.col(_DAY)) & (F.col(_NEXT).isNull() | (d < F.col(_NEXT))),
    )
    winners = qualified.select(*columns, F.explode(holds).alias(_SLOT_DAY)).select(
        *columns, slot_of(F.col(_SLOT_DAY)).alias(SLOT_COLUMN)
    )

    firsts = qualified.groupBy(*keys).agg(F.min(_DAY).alias(_FIRST))
    start = ring.read_slot(cur.slot) if cur.committed else ring.empty()
    if cur.committed and not ring.owns(cur.slot):  # a base table may hold copies
        start = start.select(*columns).distinct()
    before_first = F.filter(
        kept, lambda d: F.col(_FIRST).isNull() | (d < F.col(_FIRST))
    )
    carried = (
        start.select(*columns)
        .join(firsts, on=keys, how="left")
        .select(*columns, F.explode(before_first).alias(_SLOT_DAY))
        .select(*columns, slot_of(F.col(_SLOT_DAY)).alias(SLOT_COLUMN))
    )
    # Winners are one row per key per slot and carried rows come from a
    # distinct start slot, on days before the key's first winner; so rows
    # can only repeat where a key has a null part, and only those are made
    # distinct.  The key filters reach below the aggregations, so the two
    # branches split the work rather than repeat it.
    slots = winners.unionByName(carried)
    folder = ring.write_version(
        slots.where(all_keys_present(keys)).unionByName(
            slots.where(any_key_missing(keys)).distinct()
        )
    )
    numbers = [(cur.seq + 1 + i, (cur.slot + 1 + i) % ring.slots) for i in range(len(after))]
    before = {slot: log.folder_of(slot) for _, slot in numbers[-ring.slots:]}
    free = log.latest() == cur and log.append_rows(
        [(seq, slot, mark, None, None, folder) for (seq, slot), (_, mark) in zip(numbers, after)]
    )
    if not free:
        ring.drop_version(folder)
        return replay_by_day(spark, changes, ring, log, order_cols, keys, change_col, cursor_col)
    for slot, old in before.items():
        ring.drop_version(old, slot)
    return numbers[-1][1]


def _after_marks(days: list[int], top_by_day: dict[int, int]) -> list[tuple[int, int]]:
    """(day, mark after that day's tick): the running greatest processing time."""
    out, running = [], None
    for d in days:
        if d in top_by_day:
            running = top_by_day[d] if running is None else max(running, top_by_day[d])
        out.append((d, running))
    return out
