"""Series of sync ticks against running them one by one on plain rows."""

from __future__ import annotations

import pytest

from tests.helpers import bag
from tidemark.plans import snapshot_jobs as sn
from tidemark.schemas import DEVICE_COLUMNS, DEVICE_KEY

DAY = 86_400_000


def day_of(ms):
    return (ms + 8 * 3_600_000) // DAY


class PlainSync:
    """Slots as sets of rows, ticked one by one."""

    def __init__(self, changes, slot, mark, rows=()):
        self.changes, self.slot, self.mark, self.rows = changes, slot, mark, set(rows)

    def tick(self, day):
        latest = {}
        for row, time in self.changes:
            if day_of(time) <= day:
                best = latest.setdefault(row[:3], [time, set()])
                if time > best[0]:
                    best[:] = [time, set()]
                if time == best[0]:
                    best[1].add(row)
        self.source = set().union(*(rows for _, rows in latest.values()))
        seen = DEVICE_COLUMNS.index("lastsessiontime")
        self.delta = {r for r in self.source if r[seen] is not None and r[seen] >= self.mark}
        replaced = {r[:3] for r in self.delta}
        self.before, self.rows = self.rows, self.delta | {r for r in self.rows if None in r[:3] or r[:3] not in replaced}
        self.slot, self.mark = (self.slot + 1) % 10, max(time for time, _ in latest.values())


def plain_changes(spark, folder):
    rows = sn.DeviceTables(spark, folder).changes().select(*DEVICE_COLUMNS, "process_time").collect()
    assert DEVICE_COLUMNS[:3] == DEVICE_KEY
    return [(tuple(r)[:-1], r.process_time) for r in rows]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_tick_series_equals_single_ticks(spark, request, scale):
    folder = request.getfixturevalue(scale)
    given = plain_changes(spark, folder)
    seen = DEVICE_COLUMNS.index("lastsessiontime")
    on_time = [((*row[:seen], time, *row[seen + 1 :]), time) for row, time in given]
    want = []
    for feed, changes in (("given", given), ("on_time", on_time)):
        sync = PlainSync(changes, 1, 1)
        for i, day in enumerate(sorted({day_of(time) for _, time in changes}), start=1):
            sync.tick(day)
            want.append((feed, i, sync.slot, sync.mark, len(sync.source), len(sync.rows), len(sync.source - sync.rows), len(sync.rows - sync.source)))
    got = sn.sync_tick_series(spark, folder)
    assert bag(got.collect()) == bag(want)
    assert all(r[6:] == (0, 0) for r in want if r[0] == "on_time")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_write_costs_equal_single_ticks(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tables = sn.DeviceTables(spark, folder)
    cursor = sn.cursor_of(tables.commits())
    old = tables.snapshots().where(f"partitionid = {cursor.slot}").select(*DEVICE_COLUMNS).collect()
    changes = plain_changes(spark, folder)
    sync, want = PlainSync(changes, cursor.slot, cursor.mark, map(tuple, old)), []
    for i, day in enumerate(sorted({day_of(time) for _, time in changes if time > cursor.mark}), start=1):
        sync.tick(day)
        changed = len(sync.rows - sync.before)
        want.append((i, sync.slot, len(sync.delta), len(sync.rows), changed, len(sync.rows) / changed if changed else None))
    assert bag(sn.slot_write_amplification(spark, folder).collect()) == bag(want)
