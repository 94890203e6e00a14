"""Keyed tables brought up to date, inserts that read only what they touch, and
numbers that continue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.plans import event_jobs as ev
from tidemark.plans import profile_jobs as pr
from tidemark.plans.layout import build_keyed_table, insert_keyed, merge_keyed, stored_near
from tidemark.plans.numbering import NumberedRows
from tidemark.schemas import PROFILE_KEY, PROFILE_SCHEMA
from tidemark.session import scratch_path, unique_name
from tidemark.sources import staged

SCHEMA = "k int, part int, v long, name string"


def keyed(spark, rows):
    name = unique_name("keyed")
    rejected = scratch_path(spark, "rejected")
    build_keyed_table(
        spark.createDataFrame(rows, SCHEMA).repartition(3), name, scratch_path(spark, name), rejected, ["k", "part"], "v", ("k", 4), ("part", 2)
    )
    return name, spark.read.parquet(rejected)


def test_versions_conflicts_and_merges(spark):
    rows = [
        (1, 1, 5, "old"), (1, 1, 9, "new"), (1, 1, 9, "new"),
        (2, 1, 9, "a"), (2, 1, 9, "b"), (2, 1, 3, "older"),
        (3, 1, None, None), (4, 1, None, "x"), (4, 1, None, None), (None, 1, 1, "n"), (5, 2, 7, "kept"),
    ]
    name, rejected = keyed(spark, rows)
    table = {(1, 1, 9, "new"), (3, 1, None, None), (5, 2, 7, "kept")}
    assert {tuple(r) for r in spark.table(name).collect()} == table and spark.table(name).count() == 3
    conflicts = [(*row, "conflict") for row in (rows[3], rows[4], rows[7], rows[8])]
    assert bag(rejected.collect()) == bag([*conflicts, (*rows[9], "null_key")])
    with pytest.raises(ValueError):
        build_keyed_table(spark.table(name), name, "unused", "unused", ["k"], "v", ("k", 4), ("part", 2))
    updates = spark.createDataFrame([(1, 1, 8, "late"), (3, 1, None, "same time"), (5, 2, 8, "newer"), (6, 1, None, "first")], SCHEMA)
    for _ in range(2):
        merge_keyed(spark, name, updates, "v", scratch_path(spark, "rejected"))
        want = {(1, 1, 9, "new"), (3, 1, None, None), (5, 2, 8, "newer"), (6, 1, None, "first")}
        assert {tuple(r) for r in spark.table(name).collect()} == want and spark.table(name).count() == 4


def test_a_small_insert_skips_other_hash_groups(spark):
    name, _ = keyed(spark, [(k, 1, 1, "x") for k in range(40)])
    row = spark.createDataFrame([(7, 1, 2, "y")], SCHEMA)
    near = stored_near(spark, row, name)
    files = len(spark.table(name).inputFiles())
    assert 0 < near.count() < 40 and near.where("k = 7").count() == 1
    assert "PartitionFilters: [isnotnull(k_hash" in near._jdf.queryExecution().executedPlan().toString() and files > 1
    assert insert_keyed(spark, row, name).count() == 1
    assert insert_keyed(spark, row.withColumn("part", F.lit(2)), name).count() == 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_staged_profiles_are_merged(spark, request, scale):
    folder = request.getfixturevalue(scale)
    names = PROFILE_SCHEMA.fieldNames()
    at, time = [names.index(k) for k in PROFILE_KEY], names.index("updatetime")

    def versions(frame):
        found = {}
        for row in {tuple(r) for r in frame.select(*names).collect()}:
            key = tuple(row[i] for i in at)
            if None not in key:
                found.setdefault(key, {}).setdefault(-1 if row[time] is None else row[time], []).append(row)
        latest = {key: (max(times), times[max(times)]) for key, times in found.items()}
        return {key: (top, rows[0]) for key, (top, rows) in latest.items() if len(rows) == 1}

    stored = versions(spark.read.parquet(f"{folder}/account_docs.parquet"))
    texts = staged.convert(spark.read.parquet(f"{folder}/staged_profiles.parquet"), PROFILE_SCHEMA, [])
    new = versions(staged.good_rows(texts, PROFILE_SCHEMA))
    want = [new[k][1] if k not in stored or (k in new and new[k][0] > stored[k][0]) else stored[k][1] for k in stored | new]
    assert bag(pr.merge_staged_profiles(spark, folder).collect()) == bag(want)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_numbers_continue_from_run_to_run(spark, request, scale):
    folder = request.getfixturevalue(scale)
    events = spark.read.parquet(f"{folder}/event_docs.parquet")
    got = ev.index_daily_loads(spark, folder)
    assert got.columns == [*events.columns, "run_no", "id"]
    rows = got.select("run_no", "id", "updatetime").orderBy("id").collect()
    runs = [r.run_no for r in rows]
    assert runs == sorted(runs) and set(runs) == set(range(max(runs) + 1))
    assert rows[0].id > 0 and len({r.id for r in rows}) == len(rows) == events.count()
    assert got.drop("run_no", "id").exceptAll(events).isEmpty()


def test_later_runs_keep_earlier_ids(spark):
    rows = spark.range(50).select(F.col("id").alias("n"))
    numbered = NumberedRows(spark, scratch_path(spark, "numbered"), rows.schema)
    numbered.add(rows)
    before = {(r.n, r.run_no, r.id) for r in numbered.read().collect()}
    numbered.add(rows)
    after = {(r.n, r.run_no, r.id) for r in numbered.read().collect()}
    assert before < after and len({i for _, _, i in after}) == 100
    assert min(i for _, run, i in after if run == 1) > max(i for _, run, i in after if run == 0)
