"""Incremental sync of a keyed profile table into the snapshot ring.

One tick, for source S and cursor (slot s, mark m):

1. If S has no rows, nothing is written and the cursor stays.
2. The next mark is the greatest ``cursor_col`` of S, taken before the merge
   (the old mark when every value is null).
3. The delta D is the rows of S with ``change_col >= m``; null never qualifies.
4. Slot ``(s + 1) % 10`` becomes the distinct rows of D plus the rows of slot
   s whose key equals no key of D (a null key part never equals anything).
5. The slot is written, then the commit row (slot, mark) is appended.  If
   another commit, such as a rewind, came first, the tick leaves nothing behind
   and the next one starts from there.

A changed row replaces the old row whole; keys deleted at the source stay;
a change whose ``change_col`` lies below the mark is missed.  By default the
change and cursor columns are the session time and the processing time, as
in the warehouse this job feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import all_keys_present

from tidemark.operators.aggregates import source_summary
from tidemark.operators.joins import unchanged_rows
from tidemark.operators.projections import changed_since
from tidemark.operators.sets import union_distinct
from tidemark.plans.ring import RING_SLOTS, CommitLog, Cursor, SnapshotRing, commit_slot
from tidemark.schemas import DEVICE_COLUMNS, DEVICE_KEY, SLOT_COLUMN
from tidemark.sources.storage import OwnFolders

CHANGE_COL = "lastsessiontime"
CURSOR_COL = "process_time"


@dataclass(frozen=True)
class TickResult:
    """What a tick did; without ``new`` it committed nothing."""

    wrote: bool
    old: Cursor
    new: Cursor | None
    n_source: int


def cursor_of(commits: DataFrame) -> Cursor:
    """The cursor held by a commit table: the row with the greatest ``seq``."""
    rows = commits.orderBy(F.desc("seq")).limit(1).select("seq", "slot", "mark").collect()
    if not rows:
        return Cursor(0, 1, 1, False)
    r = rows[0]
    return Cursor(int(r["seq"]), int(r["slot"]), int(r["mark"]), True)


def _match_key(keys: list[str], columns: list[str]) -> Column:
    """What an old row must share with a delta row to be replaced by it.

    For a full key it is the key; for a key with a null part (which never
    matches another key) it is the whole row, so that such an old row only
    gives way to an identical delta row, which the distinct union would have
    collapsed with it anyway.
    """
    others = [c for c in columns if c not in keys]
    rest = F.when(all_keys_present(keys), F.lit(None)).otherwise(
        F.struct(*[F.col(c) for c in others])
    )
    return F.struct(*[F.col(k) for k in keys], rest.alias("rest"))


def merge_delta(
    delta: DataFrame,
    old: DataFrame,
    keys: list[str] = DEVICE_KEY,
    columns: list[str] = DEVICE_COLUMNS,
    distinct: bool = True,
    old_is_distinct: bool = False,
) -> DataFrame:
    """Distinct rows of ``delta`` plus the rows of ``old`` whose key it lacks.

    In general the union is made distinct over all columns, which shuffles
    the whole snapshot.  When ``old`` is known to hold distinct rows (every
    slot a ring writes does), duplicates can only come from the delta itself
    or from an old row with a null key part equal to a delta row; so only
    the delta is made distinct and such old rows are dropped by the anti-join
    instead.  With a small delta that needs no shuffle of the snapshot at all.
    """
    if distinct and old_is_distinct:
        d = delta.select(*columns).distinct()
        d_match = d.select(_match_key(keys, columns).alias("__delta_match"))
        old_m = old.select(*columns).withColumn("__match", _match_key(keys, columns))
        kept = old_m.join(
            d_match, old_m["__match"] == d_match["__delta_match"], "left_anti"
        ).drop("__match")
        return d.unionByName(kept)
    kept = unchanged_rows(old.select(*columns), delta, keys)
    return union_distinct(delta.select(*columns), kept, distinct)


def run_tick(
    spark: SparkSession,
    source: DataFrame,
    ring: SnapshotRing,
    log: CommitLog,
    keys: list[str] = DEVICE_KEY,
    change_col: str = CHANGE_COL,
    cursor_col: str = CURSOR_COL,
    distinct: bool = True,
    materialize_delta: bool = True,
    batch_id: int | None = None,
    trigger: str | None = None,
) -> TickResult:
    """Run one sync tick of ``source`` into ``ring`` and commit it to ``log``.

    Use the same ``distinct`` for every tick of a ring (``False`` only for
    rows that cannot be compared, such as map columns).  With ``batch_id``
    (the trigger's batch number) a batch that ``trigger``
    (a name for the trigger, recorded in the commit's note) has already
    committed is skipped, so a replayed trigger does not tick twice.  The
    delta is stored for the length of the tick, so that both branches of the
    merge see the same rows even when the source is a live, changing table.
    """
    ring.log = log
    cur = log.latest()
    if batch_id is not None and log.has_batch(batch_id, trigger):
        return TickResult(False, cur, None, -1)
    n_source, top = source_summary(source, cursor_col)
    if n_source == 0:
        return TickResult(False, cur, None, 0)
    next_mark = cur.mark if top is None else top
    delta = changed_since(source, change_col, cur.mark).select(*ring.columns)
    own, stored = OwnFolders(spark), None
    if materialize_delta:
        delta, stored = own.store(delta, "sync_delta")
    old = ring.read_slot(cur.slot) if cur.committed else ring.empty()
    # Slots the ring wrote itself hold distinct rows; slots of a base table
    # may not.
    old_distinct = (not cur.committed) or ring.owns(cur.slot)
    merged = merge_delta(delta, old, keys, ring.columns, distinct, old_distinct and distinct)
    new = commit_slot(ring, log, merged, cur, next_mark, trigger, batch_id)
    if stored:
        own.remove(stored)
    return TickResult(new is not None, cur, new, n_source)


def plan_tick(
    source: DataFrame,
    snapshots: DataFrame,
    cursor: Cursor,
    keys: list[str] = DEVICE_KEY,
    columns: list[str] = DEVICE_COLUMNS,
    change_col: str = CHANGE_COL,
    cursor_col: str = CURSOR_COL,
    slots: int = RING_SLOTS,
) -> DataFrame:
    """Dry run of the next tick: the sizes it would read and write, and the
    next cursor, without writing anything.

    One row: n_source, n_delta, n_kept, n_output, next_slot, next_mark,
    will_write.  ``snapshots`` is the ring read as one table with
    ``partitionid``.
    """
    spark = source.sparkSession
    n_source, top = source_summary(source, cursor_col)
    delta = changed_since(source, change_col, cursor.mark).select(*columns)
    held = (F.col(SLOT_COLUMN) == F.lit(cursor.slot)) & F.lit(cursor.committed)
    old = snapshots.where(held).select(*columns)
    kept = unchanged_rows(old, delta, keys)
    tagged = delta.withColumn("__d", F.lit(1)).withColumn("__k", F.lit(0)).unionByName(
        kept.withColumn("__d", F.lit(0)).withColumn("__k", F.lit(1))
    )
    per_row = tagged.groupBy(*columns).agg(F.sum("__d").alias("__d"), F.sum("__k").alias("__k"))
    sizes = per_row.agg(
        F.coalesce(F.sum("__d"), F.lit(0)).cast("long").alias("n_delta"),
        F.coalesce(F.sum("__k"), F.lit(0)).cast("long").alias("n_kept"),
        F.count(F.lit(1)).cast("long").alias("n_output"),
    ).first()
    row = (
        n_source,
        int(sizes["n_delta"]),
        int(sizes["n_kept"]),
        int(sizes["n_output"]),
        (cursor.slot + 1) % slots,
        cursor.mark if top is None else top,
        n_source > 0,
    )
    schema = (
        "n_source long, n_delta long, n_kept long, n_output long, next_slot int,"
        " next_mark long, will_write boolean"
    )
    return spark.createDataFrame([row], schema)


def missed_changes(
    source: DataFrame,
    mark: int,
    keys: list[str] = DEVICE_KEY,
    change_col: str = CHANGE_COL,
    cursor_col: str = CURSOR_COL,
) -> DataFrame:
    """Rows changed after ``mark`` whose change time lies below it (or is null).

    The next tick filters on the change time, so it will not pick these up.
    """
    late = (F.col(cursor_col) > F.lit(mark)) & (
        (F.col(change_col) < F.lit(mark)) | F.col(change_col).isNull()
    )
    return source.where(late).select(*keys, change_col, cursor_col)


def rewind_cursor(log: CommitLog, slot: int, mark: int, slots: int = RING_SLOTS) -> Cursor:
    """Point the sync at ``slot`` and ``mark`` by appending a commit row.

    The next tick reads this row and re-reads every source row with a change
    time at or after ``mark``.  A tick that is running commits nothing.  Old
    commit rows are never edited.
    """
    if not 0 <= int(slot) < slots:
        raise ValueError(f"slot must lie in 0..{slots - 1}, got {slot}")
    return log.append(int(slot), int(mark), note="rewind", folder=log.folder_of(slot))


# The refresh statement of the device-profile warehouse: changed rows, plus the
# old slot's rows whose key did not change, without duplicates.  ``{source}``
# and ``{ring}`` are the frames passed in; ``:mark``, ``:old_slot`` and
# ``:new_slot`` are bound from the cursor.
DEVICE_REFRESH_STATEMENT = (
    "SELECT {cols}, CAST(:new_slot AS INT) AS partitionid FROM ("
    " SELECT {cols} FROM {{source}} WHERE lastsessiontime >= :mark"
    " UNION"
    " SELECT {qcols} FROM {{ring}} q LEFT ANTI JOIN"
    " (SELECT productid, sourceid, deviceproductoffset FROM {{source}}"
    "  WHERE lastsessiontime >= :mark) t"
    " ON q.productid = t.productid AND q.sourceid = t.sourceid"
    " AND q.deviceproductoffset = t.deviceproductoffset"
    " WHERE q.partitionid = :old_slot)"
).format(
    cols=", ".join(DEVICE_COLUMNS), qcols=", ".join(f"q.{c}" for c in DEVICE_COLUMNS)
)


def refresh_with_statement(
    spark: SparkSession,
    statement: str,
    source: DataFrame,
    ring: SnapshotRing,
    log: CommitLog,
    cursor_col: str = CURSOR_COL,
    batch_id: int | None = None,
    trigger: str | None = None,
    cursor: Cursor | None = None,
) -> TickResult:
    """Run a caller's refresh statement as one tick.

    The statement sees the source as ``device_profiles`` (or ``{source}``) and
    the whole ring as ``device_snapshots`` (or ``{ring}``); ``:old_slot``, ``:new_slot`` and ``:mark`` are bound as typed
    parameters, never spliced into the text.  Its rows are written into the
    new slot only, without duplicates, then the commit is appended.  A batch
    that ``trigger`` has committed is skipped.

    The source is stored for the length of the tick, as a statement may read it
    several times and a live table changes in between.  The tick starts from
    ``cursor``, by default the latest commit; if another commit has followed, it
    commits nothing.
    """
    ring.log = log
    cur = cursor or log.latest()
    if batch_id is not None and log.has_batch(batch_id, trigger):
        return TickResult(False, cur, None, -1)
    own = OwnFolders(spark)
    source, stored = own.store(source, "sync_source")
    n_source, top = source_summary(source, cursor_col)
    new = None
    if n_source:
        rows = spark.sql(
            "WITH device_profiles AS (SELECT * FROM {source}),"
            f" device_snapshots AS (SELECT * FROM {{ring}}) SELECT * FROM ({statement})",
            args={"old_slot": cur.slot, "new_slot": ring.next_slot(cur.slot), "mark": cur.mark},
            source=source,
            ring=ring.read_all() if cur.committed else ring.empty(),
        )
        # A statement that already removes duplicates leaves its output hash
        # partitioned on the columns, so this adds no shuffle.
        rows = rows.select(*ring.columns).distinct()
        new = commit_slot(ring, log, rows, cur, cur.mark if top is None else top, trigger, batch_id)
    own.remove(stored)
    return TickResult(new is not None, cur, new, n_source)


def start_sync(
    spark: SparkSession,
    read_source,
    ring: SnapshotRing,
    log: CommitLog,
    checkpoint: str,
    every_seconds: int = 30,
    once: bool = False,
    statement: str | None = None,
    **tick_options,
):
    """Keep ``ring`` current: run a tick every ``every_seconds`` seconds, with
    the caller's refresh ``statement`` if there is one.

    ``read_source`` returns a fresh frame of the live source on each tick.
    Each tick records its trigger batch id in the commit, with the trigger's
    checkpoint as its note, so a batch replayed after a restart is recognised
    and skipped, while a trigger started afresh never matches old batch ids.
    Returns the streaming query.
    """
    from tidemark.streaming.periodic import start_periodic

    trigger = f"trigger:{checkpoint}"

    def tick(batch_id: int) -> None:
        if statement is not None:
            refresh_with_statement(
                spark, statement, read_source(), ring, log, batch_id=batch_id, trigger=trigger,
                **tick_options,
            )
            return
        run_tick(
            spark, read_source(), ring, log, batch_id=batch_id, trigger=trigger, **tick_options
        )

    return start_periodic(spark, tick, checkpoint, every_seconds, once)
