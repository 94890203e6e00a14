"""The snapshot ring and its commit log.

A ring keeps ``slots`` full copies of a table, so readers can go back up to
``slots - 1`` versions.  Every tick writes its slot to a folder of its own and
then appends a commit row that names the folder.  A slot is what its latest
commit names, so what a failed or overtaken tick wrote is never seen, and a
rewind may point at any slot at any time.

The commit log is an append-only Parquet folder with one small file per
commit, named by its number.  A commit succeeds only if that name is still
free: of two writers exactly one gets it.  The row with the greatest ``seq`` is
the cursor; a rewind is just a later row, so history is never edited.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.schemas import DEVICE_COLUMNS, DEVICE_SCHEMA, SLOT_COLUMN
from tidemark.sources.storage import OwnFolders, publish_file

COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("slot", IntegerType(), False),
        StructField("mark", LongType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("note", StringType(), True),
        StructField("batch_id", LongType(), True),
        StructField("folder", StringType(), True),
    ]
)
COMMIT_COLUMNS = [f.name for f in COMMIT_SCHEMA.fields]

# Where a sync starts when nothing has been committed yet.
INITIAL_SLOT = 1
INITIAL_MARK = 1
RING_SLOTS = 10


@dataclass(frozen=True)
class Cursor:
    """Slot and high-water mark of the last commit (or the initial values)."""

    seq: int
    slot: int
    mark: int
    committed: bool


def _missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def as_commits(commits: DataFrame) -> DataFrame:
    """Commit rows in the log's columns; columns a table lacks are null."""
    present = set(commits.columns)
    return commits.select(
        *[
            F.col(c).cast(COMMIT_SCHEMA[c].dataType).alias(c) if c in present
            else F.lit(None).cast(COMMIT_SCHEMA[c].dataType).alias(c)
            for c in COMMIT_COLUMNS
        ]
    )


# Commits are stored in folders of this many consecutive sequence numbers.
COMMITS_PER_BLOCK = 1000


class CommitLog:
    """Append-only log of sync commits.

    Commits are stored in blocks of ``COMMITS_PER_BLOCK`` consecutive
    sequence numbers, ``<path>/block=<seq // COMMITS_PER_BLOCK>``, one small
    file per commit.  The cursor is found in the last block, located with a
    logarithmic number of folder probes, so a tick reads at most one block
    however long the log has grown.

    ``history`` is an optional read-only table of earlier commits (for
    example the log of a previous system); new commits go to ``path`` and the
    log reads as both together.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = None if history is None else as_commits(history)
        self._history_top: Cursor | None = None
        self._first_block: int | None = None

    def _block_path(self, block: int) -> str:
        return f"{self.path}/block={int(block)}"

    def _read_path(self, path: str) -> DataFrame | None:
        try:
            df = self.spark.read.schema(COMMIT_SCHEMA).option("basePath", self.path).parquet(path)
        except AnalysisException as err:
            if not _missing_path(err):
                raise
            return None
        return df.select(*COMMIT_COLUMNS)

    def _has_block(self, block: int) -> bool:
        return self._read_path(self._block_path(block)) is not None

    def _top_of(self, df: DataFrame | None) -> Cursor | None:
        if df is None:
            return None
        rows = df.orderBy(F.desc("seq")).limit(1).select("seq", "slot", "mark").collect()
        if not rows:
            return None
        r = rows[0]
        return Cursor(int(r["seq"]), int(r["slot"]), int(r["mark"]), True)

    def _history_latest(self) -> Cursor | None:
        if self.history is None:
            return None
        if self._history_top is None:
            self._history_top = self._top_of(self.history) or Cursor(0, INITIAL_SLOT, INITIAL_MARK, False)
        return self._history_top if self._history_top.committed else None

    def _last_block(self) -> int | None:
        """The highest block written under ``path``.

        Blocks are dense from the first one after the history, or from the
        block of the latest commit of a log that was adopted from elsewhere.
        """
        first = self._first_block
        if first is None:
            hist = self._history_latest()
            first = 0 if hist is None else (hist.seq + 1) // COMMITS_PER_BLOCK
            if not self._has_block(first):
                top = self._top_of(self._read_path(self.path))
                if top is None:
                    return None
                first = top.seq // COMMITS_PER_BLOCK
            self._first_block = first
        step = 1
        while self._has_block(first + step):
            step *= 2
        lo, hi = first + step // 2, first + step  # lo exists, hi does not
        if step == 1:
            return first
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if self._has_block(mid):
                lo = mid
            else:
                hi = mid
        return lo

    def _recent(self) -> DataFrame | None:
        """Commits of the last block (and the one before, across a boundary)."""
        last = self._last_block()
        if last is None:
            return None
        paths = [self._block_path(b) for b in (last - 1, last) if b >= 0 and self._has_block(b)]
        return self.spark.read.schema(COMMIT_SCHEMA).option("basePath", self.path).parquet(
            *paths
        ).select(*COMMIT_COLUMNS)

    def read(self) -> DataFrame:
        """All commit rows; empty when nothing has been committed."""
        own = self._read_path(self.path)
        if own is None:
            own = self.spark.createDataFrame([], COMMIT_SCHEMA)
        return own if self.history is None else self.history.unionByName(own)

    def latest(self) -> Cursor:
        """The cursor: the commit with the greatest ``seq``."""
        own = self._top_of(self._recent())
        if own is not None:
            return own
        return self._history_latest() or Cursor(0, INITIAL_SLOT, INITIAL_MARK, False)

    def back(self, versions: int) -> Cursor | None:
        """The commit ``versions`` before the latest, or None if there is none."""
        rows = self.read().orderBy(F.desc("seq")).limit(versions + 1).select("seq", "slot", "mark").collect()
        return Cursor(*rows[-1], True) if len(rows) > versions else None

    def has_batch(self, batch_id: int, note: str | None = None) -> bool:
        """True when a commit records trigger batch ``batch_id``.

        ``note`` names the trigger when several write to one log.  A trigger's
        batch ids only grow, so a recent commit with a lower one settles that
        the batch is new; only without such a commit is the whole log searched.
        """

        def of_trigger(commits: DataFrame) -> DataFrame:
            own = commits.where(F.col("batch_id").isNotNull())
            return own if note is None else own.where(F.col("note") == F.lit(note))

        recent = self._recent()
        if recent is not None:
            ids = of_trigger(recent).agg(
                F.coalesce(F.max(F.col("batch_id") == F.lit(batch_id)), F.lit(False)).alias("same"),
                F.max("batch_id").alias("top"),
            ).first()
            if ids["same"]:
                return True
            if ids["top"] is not None and ids["top"] < batch_id:
                return False
        return not of_trigger(self.read()).where(F.col("batch_id") == F.lit(batch_id)).isEmpty()

    def folder_of(self, slot: int) -> str | None:
        """The folder that the latest commit of ``slot`` names, if any."""
        for commits in (self._recent(), self._read_path(self.path)):
            if commits is None:
                return None
            rows = commits.where(F.col("slot") == F.lit(int(slot))).orderBy(F.desc("seq")).limit(1).select("folder").collect()
            if rows:
                return rows[0]["folder"]
        return None

    def append(
        self,
        slot: int,
        mark: int,
        note: str | None = None,
        batch_id: int | None = None,
        after: Cursor | None = None,
        folder: str | None = None,
    ) -> Cursor | None:
        """Append the next commit row and return it as the new cursor.

        ``folder`` names what the ring wrote for the slot.  With ``after``
        nothing is written, and None returned, when another commit has followed
        that one; otherwise a number taken meanwhile is passed over.
        """
        while True:
            latest = self.latest()
            if after is not None and latest != after:
                return None
            if self.append_rows([(latest.seq + 1, slot, mark, note, batch_id, folder)]):
                return Cursor(latest.seq + 1, slot, mark, True)

    def append_rows(self, rows: list[tuple]) -> bool:
        """Append ``(seq, slot, mark, note, batch_id, folder)`` rows of
        consecutive numbers, or none of them if another writer has the first."""
        schema = "seq long, slot int, mark long, note string, batch_id long, folder string"
        own = OwnFolders(self.spark)
        for first in sorted({max(row[0] // COMMITS_PER_BLOCK * COMMITS_PER_BLOCK, rows[0][0]) for row in rows}):
            block = first // COMMITS_PER_BLOCK
            df = self.spark.createDataFrame([row for row in rows if row[0] // COMMITS_PER_BLOCK == block], schema)
            df = df.withColumn("committed_at", F.current_timestamp()).select(*COMMIT_COLUMNS)
            staged = own.made(f"{self.path}/_staged/{uuid.uuid4().hex}")
            df.coalesce(1).write.parquet(staged)
            free = publish_file(self.spark, staged, f"{self._block_path(block)}/commit-{first:012d}.parquet")
            own.remove(staged)
            if not free:
                return False
        return True

    def adopt(self, commits: DataFrame) -> None:
        """Copy existing commit rows (seq, slot, mark, committed_at, note) in."""
        block = F.floor(F.col("seq") / F.lit(COMMITS_PER_BLOCK)).cast("long").alias("block")
        (
            as_commits(commits)
            .select(*COMMIT_COLUMNS, block)
            .repartition(1)
            .write.mode("append")
            .partitionBy("block")
            .parquet(self.path)
        )


class SnapshotRing:
    """A ring of full snapshots of a keyed table.

    ``log`` is the commit log that says which folder holds each slot; ticks set
    it.  A slot whose latest commit names none is the folder
    ``partitionid=<slot>``, which :meth:`write_slot` fills.

    ``base`` is an optional read-only snapshot table with a ``partitionid``
    column (an existing warehouse ring).  Slots are written under ``path``
    only; a slot not written there is read from ``base``.  So an existing ring
    is taken over without copying it, and its slots are replaced one tick at
    a time.

    Every slot written under ``path`` holds distinct rows; the sync tick
    relies on that to avoid re-deduplicating the whole snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: list[str] | None = None,
        schema: StructType | None = None,
        slots: int = RING_SLOTS,
        base: DataFrame | None = None,
        log: CommitLog | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns or DEVICE_COLUMNS
        self.schema = schema or DEVICE_SCHEMA
        self.slots = slots
        self.base = base
        self.log = log
        self._folders = OwnFolders(spark)

    def next_slot(self, slot: int) -> int:
        """The slot a tick after ``slot`` writes."""
        return (slot + 1) % self.slots

    def _slot_path(self, folder: str | None, slot: int) -> str:
        return "/".join([self.path, *([folder] if folder else []), f"{SLOT_COLUMN}={int(slot)}"])

    def slot_path(self, slot: int) -> str:
        """Where the current rows of ``slot`` lie under the ring's own path."""
        return self._slot_path(self.log.folder_of(slot) if self.log else None, slot)

    def _own_slot(self, slot: int) -> DataFrame | None:
        """Rows that the ring has written for ``slot``; None if it never did."""
        path = self.slot_path(slot)
        try:
            return self.spark.read.schema(self.schema).parquet(path)
        except AnalysisException as err:
            if not _missing_path(err):
                raise
        folder = path.rsplit("/", 1)[0]
        if folder == self.path:
            return None
        # A write of several slots makes no folder for one without rows.
        return self.spark.read.schema(self.schema).parquet(folder).limit(0)

    def read_slot(self, slot: int) -> DataFrame:
        """Rows of one slot with its ``partitionid``, read by path.

        A slot that the ring has not written comes from ``base``; one without
        rows there is empty.  Without ``base`` it is an error.
        """
        df = self._own_slot(slot)
        if df is None:
            if self.base is None:
                raise LookupError(f"slot {slot} has not been written to {self.path}")
            df = self.base.where(F.col(SLOT_COLUMN) == F.lit(int(slot)))
        return df.select(*self.columns, F.lit(int(slot)).alias(SLOT_COLUMN))

    def owns(self, slot: int) -> bool:
        """True when the ring has written ``slot`` (a listing, no job)."""
        return self._own_slot(slot) is not None

    def written_slots(self) -> list[int]:
        """Slots that the ring has written."""
        return [slot for slot in range(self.slots) if self.owns(slot)]

    def read_all(self) -> DataFrame:
        """Every slot at once with its ``partitionid``."""
        written = self.written_slots()
        parts = [self.read_slot(slot) for slot in written]
        if self.base is not None:
            base = self.base.select(*self.columns, F.col(SLOT_COLUMN).cast("int"))
            parts.append(base.where(F.col(SLOT_COLUMN).isNull() | ~F.col(SLOT_COLUMN).isin(written)) if written else base)
        return reduce(DataFrame.unionByName, parts) if parts else self.empty()

    def empty(self) -> DataFrame:
        """A frame with the ring's columns and ``partitionid`` but no rows."""
        return self.spark.createDataFrame([], self.schema).select(
            *self.columns, F.lit(None).cast("int").alias(SLOT_COLUMN)
        )

    def write_slot(self, df: DataFrame, slot: int) -> None:
        """Fill the folder of a slot that no commit has named yet.

        ``df`` must hold distinct rows.
        """
        df.select(*self.columns).write.mode("overwrite").parquet(self._slot_path(None, slot))

    def write_version(self, df: DataFrame, slot: int | None = None) -> str:
        """Write new versions of slots beside the current ones; returns the
        folder for the commit to name.

        ``df`` must hold distinct rows, of ``slot`` or of the slots in its
        ``partitionid``.
        """
        folder = f"_versions/{uuid.uuid4().hex}"
        path = self._folders.made(f"{self.path}/{folder}")
        if slot is None:
            df.select(*self.columns, SLOT_COLUMN).write.partitionBy(SLOT_COLUMN).parquet(path)
        else:
            df.select(*self.columns).write.parquet(self._slot_path(folder, slot))
        return folder

    def drop_version(self, folder: str | None, slot: int | None = None) -> None:
        """Remove what a tick of this object wrote, once no commit names it.

        Versions that an earlier process wrote stay: only folders of this run
        are ever removed.
        """
        if folder:
            self._folders.remove(f"{self.path}/{folder}" if slot is None else self._slot_path(folder, slot))

    def adopt(self, snapshots: DataFrame) -> None:
        """Copy an existing snapshot table (with ``partitionid``) into the ring,
        each slot without duplicate rows."""
        (
            snapshots.select(*self.columns, SLOT_COLUMN)
            .distinct()
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SLOT_COLUMN)
            .parquet(self.path)
        )


def commit_slot(
    ring: SnapshotRing,
    log: CommitLog,
    rows: DataFrame,
    after: Cursor,
    mark: int,
    note: str | None = None,
    batch_id: int | None = None,
) -> Cursor | None:
    """Write ``rows`` as the slot after ``after`` and commit it.

    Returns None, leaving nothing behind, when another commit came first.
    """
    slot = ring.next_slot(after.slot)
    folder, before = ring.write_version(rows, slot), log.folder_of(slot)
    new = log.append(slot, mark, note=note, batch_id=batch_id, after=after, folder=folder)
    ring.drop_version(*((folder, None) if new is None else (before, slot)))
    return new
