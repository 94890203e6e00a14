"""Properties of the sync merge and tick, over generated sources."""

from __future__ import annotations

import random
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from tests.test_golden import MINI_COLUMNS, MINI_SCHEMA, source
from tidemark.operators.projections import changed_since
from tidemark.plans.ring import CommitLog, SnapshotRing
from tidemark.plans.sync import merge_delta, run_tick

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 2)),
    st.integers(1, 2),
    st.integers(1, 4),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 20)),
)


@settings(max_examples=6, deadline=None)
@given(old=st.lists(row, max_size=12), new=st.lists(row, max_size=12), mark=st.integers(0, 20))
def test_merging_a_delta_twice_equals_once(spark, old, new, mark):
    old_df = spark.createDataFrame(old, MINI_SCHEMA)
    delta = changed_since(spark.createDataFrame(new, MINI_SCHEMA), "lastsessiontime", mark)
    once = merge_delta(delta, old_df, columns=MINI_COLUMNS)
    twice = merge_delta(delta, once, columns=MINI_COLUMNS)
    assert bag(once.collect()) == bag(twice.collect())


def test_ticks_without_deletes_or_late_rows_equal_a_full_reload(spark):
    rnd = random.Random(3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ring = SnapshotRing(spark, f"{work}/ring", MINI_COLUMNS, MINI_SCHEMA)
    log = CommitLog(spark, f"{work}/log")
    state = {}
    clock = 100
    for _ in range(4):
        # Some keys change (session time = processing time: never late), new
        # keys appear, none disappear.
        for key in list(state) + [(1, 1, rnd.randint(1, 30)) for _ in range(3)]:
            if key not in state or rnd.random() < 0.4:
                clock += 1
                state[key] = (rnd.randint(0, 9), clock)
        rows = [(*k, age, t, t) for k, (age, t) in state.items()]
        run_tick(spark, source(spark, rows), ring, log, materialize_delta=False)
    full = {(*k, age, t) for k, (age, t) in state.items()}
    assert bag(ring.read_slot(log.latest().slot).select(*MINI_COLUMNS).collect()) == bag(full)


@settings(max_examples=8, deadline=None)
@given(old=st.lists(row, max_size=12), new=st.lists(row, max_size=12), mark=st.integers(0, 20))
def test_merge_over_a_distinct_slot_equals_the_full_distinct(spark, old, new, mark):
    old_df = spark.createDataFrame(old, MINI_SCHEMA).distinct()
    incoming = spark.createDataFrame(new + old[:3], MINI_SCHEMA)
    delta = changed_since(incoming, "lastsessiontime", mark)
    full = merge_delta(delta, old_df, columns=MINI_COLUMNS)
    fast = merge_delta(delta, old_df, columns=MINI_COLUMNS, old_is_distinct=True)
    assert bag(fast.collect()) == bag(full.collect())
