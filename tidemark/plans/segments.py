"""A table that grows by small loads, which are merged as they pile up.

Every load adds its rows as one segment of level 0.  Four segments of level 0
become one of level 1, and three of level 1 one of level 2, which stays.  So a
table of many loads has few files, and a row is rewritten at most twice.

Readers follow a list of the live segments.  A load or merge first writes its
segment and then puts a new list in place, under the next free number.  So a
reader sees every row once at any time, and a merge that is cut short changes
nothing: its segment is on no list, and the next load merges again.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.storage import OwnFolders, publish_file

#: Segments of each level that become one of the next.
THRESHOLDS = (4, 3)
LIST_SCHEMA = "version long, first_load long, last_load long, level int, n_rows long, folder string"


@dataclass(frozen=True)
class Segment:
    """The rows of loads ``first_load`` to ``last_load``."""

    first_load: int
    last_load: int
    level: int
    n_rows: int
    folder: str = ""


def next_merge(segments: list[Segment], thresholds: tuple[int, ...] = THRESHOLDS) -> list[Segment]:
    """The segments to merge now; none if no level is full."""
    for level, threshold in enumerate(thresholds):
        same = [s for s in segments if s.level == level]
        if len(same) >= threshold:
            return same[:threshold]
    return []


def merged(parts: list[Segment], folder: str = "") -> Segment:
    return Segment(parts[0].first_load, parts[-1].last_load, parts[0].level + 1, sum(p.n_rows for p in parts), folder)


class SegmentedTable:
    """A table under ``path``, written by one loader at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, thresholds: tuple[int, ...] = THRESHOLDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.thresholds = thresholds

    def _listed(self) -> tuple[int, list[Segment]]:
        """Number and segments of the newest list, in order of their loads."""
        try:
            lists = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return 0, []
        newest = lists.agg(F.max("version").alias("version"))
        rows = lists.join(newest, "version", "left_semi").orderBy("first_load").collect()
        return rows[0]["version"], [Segment(*row[1:]) for row in rows]

    def segments(self) -> list[Segment]:
        """The live segments."""
        return self._listed()[1]

    def read(self) -> DataFrame:
        """All rows, from the segments that are live now."""
        live = [self._rows(segment) for segment in self.segments()]
        return reduce(DataFrame.unionByName, live) if live else self.spark.createDataFrame([], self.schema)

    def _rows(self, segment: Segment) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{segment.folder}")

    def _publish(self, version: int, segments: list[Segment]) -> None:
        own = OwnFolders(self.spark)
        staged = own.made(f"{self.path}/_staged/{uuid.uuid4().hex}")
        self.spark.createDataFrame([(version, *astuple(s)) for s in segments], LIST_SCHEMA).coalesce(1).write.parquet(staged)
        free = publish_file(self.spark, staged, f"{self.path}/lists/list-{version:012d}.parquet")
        own.remove(staged)
        if not free:
            raise RuntimeError(f"another loader has changed {self.path}; nothing was loaded")

    def load(self, rows: DataFrame) -> None:
        """Add ``rows`` as one load, then merge what has piled up."""
        version, live = self._listed()
        number = live[-1].last_load + 1 if live else 0
        folder = f"segments/{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        added = Segment(number, number, 0, 0, folder)
        live.append(replace(added, n_rows=self._rows(added).count()))
        self._publish(version + 1, live)
        self.merge()

    def merge(self) -> None:
        """Merge segments until no level is full."""
        version, live = self._listed()
        while parts := next_merge(live, self.thresholds):
            version += 1
            folder = f"segments/{uuid.uuid4().hex}"
            reduce(DataFrame.unionByName, map(self._rows, parts)).write.parquet(f"{self.path}/{folder}")
            live = sorted([s for s in live if s not in parts] + [merged(parts, folder)], key=lambda s: s.first_load)
            self._publish(version, live)

    def load_backlog(self, rows: DataFrame, number: Column, sizes: list[int]) -> None:
        """Add many loads at once, ``number`` giving each row's from 0 and
        ``sizes`` the rows of each.

        The segments are those that single loads would leave, but every row is
        written once, in one job.
        """
        version, live = self._listed()
        start, new = (live[-1].last_load + 1 if live else 0), []
        for load, size in enumerate(sizes, start=start):
            new.append(Segment(load, load, 0, size))
            while parts := next_merge(new, self.thresholds):
                new = sorted([s for s in new if s not in parts] + [merged(parts)], key=lambda s: s.first_load)
        if not new:
            return
        folder = f"segments/{uuid.uuid4().hex}"
        firsts = F.array(*[F.lit(s.first_load - start) for s in new])
        segment = F.array_max(F.filter(firsts, lambda first: first <= number))
        placed = rows.select(*self.schema.fieldNames(), segment.alias("__segment"))
        placed.hint("rebalance", "__segment").write.partitionBy("__segment").parquet(f"{self.path}/{folder}")
        new = [replace(s, folder=f"{folder}/__segment={s.first_load - start}") for s in new]
        self._publish(version + 1, live + new)
        self.merge()
