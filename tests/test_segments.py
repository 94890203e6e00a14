"""Tables of small loads: what readers see while segments are merged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.operators.asof import as_of
from tidemark.plans import event_jobs as ev
from tidemark.plans.segments import SegmentedTable
from tidemark.session import scratch_path


def rows_of(spark, load):
    return spark.createDataFrame([(load, f"row {i}") for i in range(load % 3 + 1)] * 2, "load long, name string")


def shape(table):
    return [(s.first_load, s.last_load, s.level, s.n_rows) for s in table.segments()]


def test_single_loads_and_a_backlog_leave_the_same_segments(spark):
    schema = rows_of(spark, 0).schema
    one, many = (SegmentedTable(spark, scratch_path(spark, "loads"), schema) for _ in range(2))
    sizes = []
    for load in range(14):
        rows = rows_of(spark, load)
        sizes.append(rows.count())
        one.load(rows)
        assert one.read().count() == sum(sizes)
    assert [s[:3] for s in shape(one)] == [(0, 11, 2), (12, 12, 0), (13, 13, 0)]
    backlog = one.read().where("load < 13")
    many.load_backlog(backlog, F.col("load"), sizes[:13])
    many.load(rows_of(spark, 13))
    assert shape(many) == shape(one)
    assert bag(many.read().collect()) == bag(one.read().collect())


def test_a_merge_cut_short_loses_and_repeats_nothing(spark, monkeypatch):
    table = SegmentedTable(spark, scratch_path(spark, "loads"), rows_of(spark, 0).schema)
    for load in range(3):
        table.load(rows_of(spark, load))
    publish, seen = table._publish, []

    def publish_loads_only(version, segments):
        seen.append(table.read().count())  # a reader in the middle of a merge
        if any(s.level for s in segments):
            raise KeyboardInterrupt
        publish(version, segments)

    monkeypatch.setattr(table, "_publish", publish_loads_only)
    with pytest.raises(KeyboardInterrupt):
        table.load(rows_of(spark, 3))
    assert seen == [12, 14] and table.read().count() == 14
    monkeypatch.undo()
    table.merge()
    assert shape(table) == [(0, 3, 1, 14)]
    assert bag(table.read().collect()) == bag([row for load in range(4) for row in rows_of(spark, load).collect()])


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_events_by_arrival_day(spark, request, scale):
    folder = request.getfixturevalue(scale)
    events = spark.read.parquet(f"{folder}/event_docs.parquet")
    days = {}
    for (time,) in events.select("updatetime").collect():
        day = float("inf") if time is None else (time + 8 * 3_600_000) // 86_400_000
        days[day] = days.get(day, 0) + 1
    live = []
    for load, day in enumerate(sorted(days)):
        live.append((load, load, 0, days[day]))
        for level, most in ((0, 4), (1, 3)):
            same = [s for s in live if s[2] == level]
            if len(same) == most:
                live = sorted([s for s in live if s[2] != level] + [(same[0][0], same[-1][1], level + 1, sum(s[3] for s in same))])
    assert bag(ev.load_events_by_arrival_day(spark, folder).collect()) == bag(live)


@pytest.mark.parametrize("tasks", [1, 4, 32])
def test_as_of_join_splits_busy_keys_by_time(spark, tasks):
    # One device has most events; several changes share a time, and some keys and times are null.
    events = [(7, i % 90, i) for i in range(600)] + [(k, t, -k) for k in range(6) for t in (5, 40, None)] + [(None, 3, 1), (7, 50, 0), (7, 50, 0)]
    changes = [(k, t, t // 2) for k in (1, 2, 7) for t in range(10, 80, 7)] + [(7, 24, 1), (7, 24, 12), (7, 24, None), (None, 1, 1), (3, None, 1)]
    want = []
    for key, time, n in events:
        known = [(t, v) for k, t, v in changes if None not in (key, time, t) and k == key and t <= time]
        latest = {v for t, v in known if t == max(known, key=lambda c: c[0])[0]} if known else {None}
        want += [(key, time, n, v) for v in latest]
    got = as_of(
        spark.createDataFrame(events, "k int, at long, n long"), spark.createDataFrame(changes, "k int, since long, v int"),
        ["k"], "at", "since", ["v"], tasks,
    )
    assert got.columns == ["k", "at", "n", "v"] and bag(got.collect()) == bag(want)
