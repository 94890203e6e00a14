"""Jobs over device profiles and the snapshot ring, run against a folder of
tables.

``device_snapshots`` is the ring read as one table (59 profile columns plus
``partitionid``) and ``sync_commits`` its commit log.  Jobs that write first
lay the given tables out as a writable ring and log under the session's
shared folder, then run the job there.  Constants ending in ``_SQL`` state
the same results in plain SQL over the tables by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import table_order
from tidemark.operators import audits
from tidemark.operators.latest import latest_per_key
from tidemark.operators.projections import project
from tidemark.plans.layout import compact_table, copy_keyed_table as copy_keyed
from tidemark.plans.layout import write_range_layout
from tidemark.plans.refresh import start_refresh
from tidemark.plans.replay import day_of, replay_by_day
from tidemark.plans.ring import (
    INITIAL_MARK,
    INITIAL_SLOT,
    RING_SLOTS,
    CommitLog,
    Cursor,
    SnapshotRing,
)
from tidemark.plans.spans import compare_with_source, life_spans, slot_rows, write_costs
from tidemark.plans.sync import (
    DEVICE_REFRESH_STATEMENT,
    cursor_of,
    missed_changes,
    plan_tick,
    refresh_with_statement,
    rewind_cursor,
    run_tick,
    start_sync,
)
from tidemark.schemas import (
    DEVICE_COLUMNS,
    DEVICE_FIELDS,
    DEVICE_KEY,
    DEVICE_SOURCE_COLUMNS,
    DEVICE_SOURCE_SCHEMA,
    SLOT_COLUMN,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    struct,
)
from tidemark.session import scratch_path, unique_name
from tidemark.sources.folder import TableFolder
from tidemark.sources.warehouse import create_empty_table

# How far back the time-travel read goes, and the operator's rewind.
PREVIOUS_VERSIONS = 1
REWIND_SLOT = 3
REWIND_BY_MS = 86_400_000
RANGE_FILES = 16

_COLS = ", ".join(DEVICE_COLUMNS)
_KEY_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in DEVICE_KEY)
_KEY_MISSING = " OR ".join(f"{k} IS NULL" for k in DEVICE_KEY)
_CURSOR = "(SELECT slot, mark, seq FROM sync_commits ORDER BY seq DESC LIMIT 1)"


class DeviceTables:
    """The device-profile tables of a folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.t = TableFolder(spark, folder)

    def path(self, name: str) -> str:
        """Location of table ``name`` in the folder."""
        return self.t.path(name)

    def profiles(self) -> DataFrame:
        """The keyed device-profile source (60 columns)."""
        return self.t.read("device_profiles", DEVICE_SOURCE_SCHEMA)

    def snapshots(self) -> DataFrame:
        """The snapshot ring as one table with ``partitionid``."""
        return self.t.read("device_snapshots", SNAPSHOT_SCHEMA)

    def commits(self) -> DataFrame:
        """The sync commit log."""
        return self.t.read("sync_commits")

    def changes(self) -> DataFrame:
        """The device-profile change feed, in arrival order."""
        return self.t.read("device_changes", DEVICE_SOURCE_SCHEMA)


def _current_slot(tables: DeviceTables) -> DataFrame:
    cursor = cursor_of(tables.commits())
    held = (F.col(SLOT_COLUMN) == F.lit(cursor.slot)) & F.lit(cursor.committed)
    return tables.snapshots().where(held)


def writable_ring(
    spark: SparkSession, tables: DeviceTables
) -> tuple[SnapshotRing, CommitLog]:
    """Take over the folder's snapshot table and commit log as a ring and log
    that write under the shared folder; nothing is copied, and slots not yet
    rewritten are read from the snapshot table."""
    work = scratch_path(spark, "ring")
    log = CommitLog(spark, f"{work}/commits", history=tables.commits())
    return SnapshotRing(spark, f"{work}/snapshots", base=tables.snapshots(), log=log), log


# ------------------------------------------------------------ reading the ring

CURRENT_SNAPSHOT_SQL = f"""
SELECT * FROM device_snapshots WHERE partitionid = (SELECT slot FROM {_CURSOR})
"""


def read_current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot the latest commit points at, rows as stored."""
    return project(_current_slot(DeviceTables(spark, folder)), SNAPSHOT_COLUMNS)


PREVIOUS_SNAPSHOT_SQL = f"""
SELECT s.* FROM device_snapshots s
JOIN sync_commits c ON s.partitionid = c.slot
WHERE c.seq = (SELECT MAX(seq) FROM sync_commits) - {PREVIOUS_VERSIONS}
  AND {PREVIOUS_VERSIONS} < {RING_SLOTS}
"""


def read_previous_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Time travel: the snapshot written by the commit one before the latest.

    Returns no rows when that commit does not exist or its slot has been
    reused since.
    """
    tables = DeviceTables(spark, folder)
    snapshots = project(tables.snapshots(), SNAPSHOT_COLUMNS)
    commits = tables.commits()
    top = cursor_of(commits)
    earlier = commits.where(F.col("seq") == F.lit(top.seq - PREVIOUS_VERSIONS))
    rows = earlier.select("slot").limit(1).collect() if top.committed else []
    if not rows or PREVIOUS_VERSIONS >= RING_SLOTS:
        return snapshots.limit(0)
    return snapshots.where(F.col(SLOT_COLUMN) == F.lit(int(rows[0]["slot"])))


NULL_KEY_SNAPSHOT_ROWS_SQL = f"""
SELECT {_COLS} FROM device_snapshots
WHERE partitionid = (SELECT slot FROM {_CURSOR}) AND ({_KEY_MISSING})
"""


def null_key_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the current snapshot with a null key part."""
    rows = audits.null_key_rows(_current_slot(DeviceTables(spark, folder)), DEVICE_KEY)
    return project(rows, DEVICE_COLUMNS)


DUPLICATE_SNAPSHOT_KEYS_SQL = f"""
SELECT productid, sourceid, deviceproductoffset, COUNT(*) AS n_versions FROM (
  SELECT DISTINCT {_COLS} FROM device_snapshots
  WHERE partitionid = (SELECT slot FROM {_CURSOR}) AND {_KEY_PRESENT}
) GROUP BY productid, sourceid, deviceproductoffset HAVING COUNT(*) > 1
"""


def duplicate_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one different row in the current snapshot."""
    return audits.duplicate_keys(
        _current_slot(DeviceTables(spark, folder)), DEVICE_KEY, DEVICE_COLUMNS
    )


SNAPSHOT_KEY_VERSIONS_SQL = f"""
SELECT a.productid, a.sourceid, a.deviceproductoffset, a.n_slots, b.n_versions FROM
 (SELECT productid, sourceid, deviceproductoffset, COUNT(DISTINCT partitionid) AS n_slots
  FROM device_snapshots WHERE {_KEY_PRESENT}
  GROUP BY productid, sourceid, deviceproductoffset) a
JOIN
 (SELECT productid, sourceid, deviceproductoffset, COUNT(*) AS n_versions FROM
   (SELECT DISTINCT {_COLS} FROM device_snapshots WHERE {_KEY_PRESENT})
  GROUP BY productid, sourceid, deviceproductoffset) b
USING (productid, sourceid, deviceproductoffset)
"""


def snapshot_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Over the whole ring: per key, the slots and distinct versions holding it."""
    return audits.key_versions(
        DeviceTables(spark, folder).snapshots(), DEVICE_KEY, DEVICE_COLUMNS, SLOT_COLUMN
    )


SNAPSHOT_DIFF_SQL = f"""
WITH c AS (SELECT seq, slot FROM sync_commits ORDER BY seq DESC LIMIT 2),
newer AS (SELECT DISTINCT {_COLS} FROM device_snapshots
          WHERE partitionid = (SELECT slot FROM c ORDER BY seq DESC LIMIT 1) AND {_KEY_PRESENT}),
older AS (SELECT DISTINCT {_COLS} FROM device_snapshots
          WHERE partitionid = (SELECT slot FROM c ORDER BY seq ASC LIMIT 1) AND {_KEY_PRESENT}),
only_one AS (
  (SELECT * FROM newer EXCEPT SELECT * FROM older)
  UNION ALL (SELECT * FROM older EXCEPT SELECT * FROM newer)),
kn AS (SELECT DISTINCT productid, sourceid, deviceproductoffset FROM newer),
ko AS (SELECT DISTINCT productid, sourceid, deviceproductoffset FROM older)
SELECT productid, sourceid, deviceproductoffset, 'added' AS change FROM kn
  WHERE (productid, sourceid, deviceproductoffset) NOT IN (SELECT * FROM ko)
UNION ALL
SELECT productid, sourceid, deviceproductoffset, 'removed' FROM ko
  WHERE (productid, sourceid, deviceproductoffset) NOT IN (SELECT * FROM kn)
UNION ALL
SELECT DISTINCT productid, sourceid, deviceproductoffset, 'changed' FROM only_one
  WHERE (productid, sourceid, deviceproductoffset) IN (SELECT * FROM kn)
    AND (productid, sourceid, deviceproductoffset) IN (SELECT * FROM ko)
"""


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added, removed or changed between the two latest committed snapshots."""
    tables = DeviceTables(spark, folder)
    commits = tables.commits()
    top = commits.orderBy(F.desc("seq")).limit(2).select("slot").collect()
    snapshots = tables.snapshots()
    if not top:
        none = snapshots.limit(0)
        return audits.snapshot_diff(none, none, DEVICE_KEY, DEVICE_COLUMNS)
    newer = snapshots.where(F.col(SLOT_COLUMN) == F.lit(int(top[0]["slot"])))
    if len(top) < 2:
        older = snapshots.limit(0)
    else:
        older = snapshots.where(F.col(SLOT_COLUMN) == F.lit(int(top[1]["slot"])))
    return audits.snapshot_diff(newer, older, DEVICE_KEY, DEVICE_COLUMNS)


# ------------------------------------------------------------ planning a tick

SYNC_TICK_PLAN_SQL = f"""
WITH cur AS {_CURSOR},
d AS (SELECT {_COLS} FROM device_profiles WHERE lastsessiontime >= (SELECT mark FROM cur)),
k AS (SELECT {_COLS} FROM device_snapshots s
      WHERE partitionid = (SELECT slot FROM cur)
        AND NOT EXISTS (SELECT 1 FROM d WHERE d.productid = s.productid
              AND d.sourceid = s.sourceid AND d.deviceproductoffset = s.deviceproductoffset))
SELECT (SELECT COUNT(*) FROM device_profiles) AS n_source,
       (SELECT COUNT(*) FROM d) AS n_delta,
       (SELECT COUNT(*) FROM k) AS n_kept,
       (SELECT COUNT(*) FROM (SELECT * FROM d UNION SELECT * FROM k)) AS n_output,
       CAST(((SELECT slot FROM cur) + 1) % 10 AS INTEGER) AS next_slot,
       COALESCE((SELECT MAX(process_time) FROM device_profiles), (SELECT mark FROM cur))
         AS next_mark,
       (SELECT COUNT(*) FROM device_profiles) > 0 AS will_write
"""


def sync_tick_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the next sync tick; nothing is written."""
    tables = DeviceTables(spark, folder)
    return plan_tick(tables.profiles(), tables.snapshots(), cursor_of(tables.commits()))


MISSED_LATE_CHANGES_SQL = f"""
SELECT productid, sourceid, deviceproductoffset, lastsessiontime, process_time
FROM device_profiles
WHERE process_time > (SELECT mark FROM {_CURSOR})
  AND (lastsessiontime < (SELECT mark FROM {_CURSOR}) OR lastsessiontime IS NULL)
"""


def missed_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles changed after the last sync whose session time lies below its mark."""
    tables = DeviceTables(spark, folder)
    return missed_changes(tables.profiles(), cursor_of(tables.commits()).mark)


# ------------------------------------------------------------ ticks

_NEXT_SLOT_ROWS_SQL = """
SELECT DISTINCT {cols}, CAST({slot} AS INTEGER) AS partitionid FROM (
  SELECT {cols} FROM device_profiles WHERE lastsessiontime >= {mark}
  UNION ALL
  SELECT {cols} FROM device_snapshots s
  WHERE partitionid = {old} AND NOT EXISTS (
    SELECT 1 FROM device_profiles d WHERE d.lastsessiontime >= {mark}
      AND d.productid = s.productid AND d.sourceid = s.sourceid
      AND d.deviceproductoffset = s.deviceproductoffset))
"""

SYNCED_SLOT_SQL = _NEXT_SLOT_ROWS_SQL.format(
    cols=_COLS,
    slot=f"((SELECT slot FROM {_CURSOR}) + 1) % 10",
    mark=f"(SELECT mark FROM {_CURSOR})",
    old=f"(SELECT slot FROM {_CURSOR})",
)
TEMPLATED_REFRESH_SQL = SYNCED_SLOT_SQL


def sync_device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental sync tick into the next slot, run by the periodic
    trigger; returns the rows of the slot it wrote."""
    tables = DeviceTables(spark, folder)
    ring, log = writable_ring(spark, tables)
    before = log.latest()
    query = start_sync(
        spark, tables.profiles, ring, log, scratch_path(spark, "sync_checkpoint"), once=True
    )
    query.awaitTermination()
    after = log.latest()
    if after.seq == before.seq:
        return ring.empty().limit(0)
    return ring.read_slot(after.slot)


BOOTSTRAP_SNAPSHOT_SQL = f"""
SELECT DISTINCT {_COLS}, CAST(2 AS INTEGER) AS partitionid FROM device_profiles
WHERE lastsessiontime >= 1
"""


def bootstrap_device_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """First tick on an empty ring (slot 1, mark 1); returns slot 2."""
    work = scratch_path(spark, "ring")
    ring = SnapshotRing(spark, f"{work}/snapshots")
    log = CommitLog(spark, f"{work}/commits")
    result = run_tick(spark, DeviceTables(spark, folder).profiles(), ring, log)
    if not result.wrote:
        return ring.empty().limit(0)
    return ring.read_slot(result.new.slot)


def templated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One tick driven by the refresh statement, with slots and mark bound."""
    tables = DeviceTables(spark, folder)
    ring, log = writable_ring(spark, tables)
    result = refresh_with_statement(spark, DEVICE_REFRESH_STATEMENT, tables.profiles(), ring, log)
    if not result.wrote:
        return ring.empty().limit(0)
    return ring.read_slot(result.new.slot)


_AFTER_REWIND_SQL = """
SELECT DISTINCT {cols} FROM device_profiles WHERE lastsessiontime >= {mark}
UNION
SELECT DISTINCT {cols} FROM {old} s WHERE NOT EXISTS (
  SELECT 1 FROM device_profiles d WHERE d.lastsessiontime >= {mark}
    AND d.productid = s.productid AND d.sourceid = s.sourceid
    AND d.deviceproductoffset = s.deviceproductoffset)
"""
SYNC_THROUGH_REWIND_SQL = f"""
WITH c AS (SELECT slot, mark FROM sync_commits ORDER BY seq DESC LIMIT 1 OFFSET 1),
old AS (SELECT * FROM device_snapshots WHERE partitionid = (SELECT slot FROM c)),
one AS ({_AFTER_REWIND_SQL.format(cols=_COLS, mark="(SELECT mark FROM c)", old="old")}),
next AS (SELECT COALESCE(MAX(process_time), (SELECT mark FROM c)) AS mark FROM device_profiles),
two AS ({_AFTER_REWIND_SQL.format(cols=_COLS, mark="(SELECT mark FROM next)", old="one")})
SELECT *, CAST(((SELECT slot FROM c) + 2) % 10 AS INTEGER) AS partitionid FROM two
"""


def sync_through_rewind(spark: SparkSession, folder: str) -> DataFrame:
    """Sync with the refresh statement while an operator steps in: the commit
    before the latest is restored during a tick, which then commits nothing, and
    two more ticks go on from there.  Returns the slot of the latest commit."""
    tables = DeviceTables(spark, folder)
    ring, log = writable_ring(spark, tables)
    running, earlier = log.latest(), log.back(1) or Cursor(0, INITIAL_SLOT, INITIAL_MARK, False)

    def tick(batch_id: int, cursor: Cursor | None = None) -> None:
        refresh_with_statement(
            spark, DEVICE_REFRESH_STATEMENT, tables.profiles(), ring, log, batch_id=batch_id,
            trigger="device_sync", cursor=cursor,
        )

    rewind_cursor(log, earlier.slot, earlier.mark)
    tick(0, running)  # had begun before the rewind
    tick(1)
    tick(2)
    return ring.read_slot(log.latest().slot)


# ------------------------------------------------------------ series of ticks

def _daily_ticks(changes: DataFrame, after: int | None = None) -> tuple[Column, list[int]]:
    """The tick that each change is first seen by, and the mark that each tick
    leaves: one tick for every day with a change later than ``after``."""
    days = changes.groupBy(day_of("process_time").alias("day")).agg(F.max("process_time").alias("top"))
    if after is not None:
        days = days.where(F.col("top") > F.lit(after))
    rows = days.where("day IS NOT NULL").orderBy("day").collect()
    day = day_of("process_time")
    ends = F.array(*[F.lit(row["day"]) for row in rows]).cast("array<bigint>")
    return F.size(F.filter(ends, lambda end: end < day)) + 1, [row["top"] for row in rows]


SERIES_SCHEMA = (
    "feed string, tick long, slot int, mark long, n_source long, n_slot long, n_missing long, n_stale long"
)


def sync_tick_series(spark: SparkSession, folder: str) -> DataFrame:
    """Run a daily sync over the change feed from an empty ring and compare
    every slot with a full reload, for the feed as it is and without late rows."""
    given = DeviceTables(spark, folder).changes()
    tick, tops = _daily_ticks(given)
    if not tops:
        return spark.createDataFrame([], SERIES_SCHEMA)
    marks = [INITIAL_MARK, *tops[:-1]]
    commits = [(i, (INITIAL_SLOT + i) % RING_SLOTS, top) for i, top in enumerate(tops, start=1)]
    numbered = spark.createDataFrame(commits, "tick long, slot int, mark long")
    results = []
    for feed, changes in (
        ("given", given),
        ("on_time", given.withColumn("lastsessiontime", F.col("process_time"))),
    ):
        spans = life_spans(changes, DEVICE_KEY, DEVICE_COLUMNS, tick, marks, "process_time", "lastsessiontime")
        path = scratch_path(spark, "life_spans")
        spans.write.parquet(path)
        spans = spark.read.schema(spans.schema).parquet(path)
        work = scratch_path(spark, "ring")
        log = CommitLog(spark, f"{work}/commits")
        ring = SnapshotRing(spark, f"{work}/snapshots", log=log)
        kept = {i: slot for i, slot, _ in commits[-RING_SLOTS:]}
        version = ring.write_version(slot_rows(spans, DEVICE_COLUMNS, kept, SLOT_COLUMN))
        log.append_rows([(i, slot, mark, feed, None, version) for i, slot, mark in commits])
        counts = compare_with_source(spans, DEVICE_COLUMNS, len(tops))
        results.append(numbered.join(counts, "tick").select(F.lit(feed).alias("feed"), "tick", "slot", "mark", "n_source", "n_slot", "n_missing", "n_stale"))
    return results[0].unionByName(results[1])


def slot_write_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily tick of the change feed, from the latest commit on: rows that
    the new slot rewrites against rows that really changed."""
    tables = DeviceTables(spark, folder)
    cursor = cursor_of(tables.commits())
    tick, tops = _daily_ticks(tables.changes(), cursor.mark)
    schema = "tick long, slot int, n_delta long, n_written long, n_changed long, amplification double"
    if not tops:
        return spark.createDataFrame([], schema)
    spans = life_spans(
        tables.changes(), DEVICE_KEY, DEVICE_COLUMNS, tick, [cursor.mark, *tops[:-1]],
        "process_time", "lastsessiontime", _current_slot(tables),
    )
    counts = write_costs(spans, DEVICE_COLUMNS, len(tops))
    return counts.select(
        "tick",
        F.pmod(F.col("tick") + cursor.slot, F.lit(RING_SLOTS)).cast("int").alias("slot"),
        "n_delta", "n_written", "n_changed",
        F.try_divide(F.col("n_written").cast("double"), F.col("n_changed")).alias("amplification"),
    )


RESUMED_CURSOR_SQL = f"""
SELECT seq, slot, mark, CAST((slot + 1) % 10 AS INTEGER) AS next_slot FROM {_CURSOR}
"""


def resume_device_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The cursor a restarted sync resumes from, and the slot it writes next."""
    commits = DeviceTables(spark, folder).commits()
    return (
        commits.orderBy(F.desc("seq"))
        .limit(1)
        .select(
            "seq", "slot", "mark",
            F.pmod(F.col("slot") + 1, F.lit(RING_SLOTS)).cast("int").alias("next_slot"),
        )
    )


def rewind_sync_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Append a rewind commit (slot 3, one day before the latest mark) and
    return the whole commit log."""
    tables = DeviceTables(spark, folder)
    log = CommitLog(spark, f"{scratch_path(spark, 'ring')}/commits", history=tables.commits())
    latest = log.latest()
    rewind_cursor(log, REWIND_SLOT, latest.mark - REWIND_BY_MS)
    return log.read().select("seq", "slot", "mark", "committed_at", "note")


def replay_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the ring from the change feed, one tick per day; returns the
    slot written last."""
    tables = DeviceTables(spark, folder)
    ring, log = writable_ring(spark, tables)
    changes = tables.changes().select(*DEVICE_SOURCE_COLUMNS, *table_order())
    last = replay_by_day(
        spark, changes, ring, log, ["__file_time", "__file_path", "__row_index"]
    )
    if last is None:
        return ring.empty().limit(0)
    return ring.read_slot(last)


# ------------------------------------------------------------ change feed

def latest_device_rows(changes: DataFrame) -> DataFrame:
    """Per device key, the change with the greatest processing time; ties go to
    the greater session time (null lowest), then to the later feed row."""
    ordered = changes.select(*DEVICE_SOURCE_COLUMNS, *table_order())
    return latest_per_key(
        ordered,
        DEVICE_KEY,
        [
            F.col("process_time"),
            F.col("lastsessiontime"),
            F.col("__file_time"),
            F.col("__file_path"),
            F.col("__row_index"),
        ],
        DEVICE_SOURCE_COLUMNS,
    )


def latest_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed reduced to the latest row per device key."""
    return latest_device_rows(DeviceTables(spark, folder).changes())


# ------------------------------------------------------------ full reload, layout

FULL_RELOAD_SQL = f"SELECT DISTINCT {_COLS} FROM device_profiles"


def full_reload_device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One tick of the periodic full overwrite of the device-profile table."""
    tables = DeviceTables(spark, folder)
    name = unique_name("device_profile")
    create_empty_table(spark, name, struct(DEVICE_FIELDS), scratch_path(spark, name))
    query = start_refresh(
        spark,
        tables.profiles,
        name,
        DEVICE_COLUMNS,
        scratch_path(spark, "refresh_checkpoint"),
        once=True,
    )
    query.awaitTermination()
    return spark.table(name)


DEVICE_PROFILES_SQL = "SELECT * FROM device_profiles"


def copy_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the keyed device-profile table into a new keyed table."""
    name = unique_name("device_profile_copy")
    copy_keyed(spark, DeviceTables(spark, folder).profiles(), name, scratch_path(spark, name), DEVICE_KEY)
    return spark.table(name)


def range_layout_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the device profiles out in sorted files with disjoint key ranges."""
    path = scratch_path(spark, "range_layout")
    write_range_layout(DeviceTables(spark, folder).profiles(), path, DEVICE_KEY, RANGE_FILES)
    return spark.read.schema(DEVICE_SOURCE_SCHEMA).parquet(path)


COMPACTED_SNAPSHOTS_SQL = "SELECT * FROM device_snapshots"


def compact_snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the snapshot files as a table, compact it into sorted files
    per slot and swap the result in; returns the live table afterwards.

    The registered table is external, so dropping it after the swap leaves
    the original files in place.
    """
    name = unique_name("device_snapshots")
    spark.catalog.createTable(
        name,
        path=DeviceTables(spark, folder).path("device_snapshots"),
        source="parquet",
        schema=SNAPSHOT_SCHEMA,
    )
    compact_table(
        spark, name, scratch_path(spark, f"{name}_compact"), DEVICE_KEY,
        partition_by=[SLOT_COLUMN],
    )
    return project(spark.table(name), SNAPSHOT_COLUMNS)
