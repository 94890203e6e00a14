"""Physical plans: filters reach the scan, joins and limits take the intended
shape, and batch operators stay on the JVM."""

from __future__ import annotations

import io
from contextlib import redirect_stdout


from tidemark.operators.audits import unmatched_codes
from tidemark.operators.joins import dictionary_join
from tidemark.operators.projections import changed_since
from tidemark.operators.ranking import top_k
from tidemark.plans import event_jobs as ev
from tidemark.plans import profile_jobs as pr
from tidemark.plans.sync import merge_delta


def plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_mark_filter_is_pushed_to_the_scan(spark, small):
    src = spark.read.parquet(f"{small}/device_profiles.parquet")
    text = plan(changed_since(src, "lastsessiontime", 5).select("productid"))
    pushed = "PushedFilters: [IsNotNull(lastsessiontime), GreaterThanOrEqual(lastsessiontime,5)]"
    assert pushed in text
    assert "ReadSchema: struct<productid:int,lastsessiontime:bigint>" in text


def test_merge_uses_anti_join(spark, small):
    snaps = spark.read.parquet(f"{small}/device_snapshots.parquet")
    src = spark.read.parquet(f"{small}/device_profiles.parquet")
    text = plan(merge_delta(changed_since(src, "lastsessiontime", 5), snaps), "extended")
    assert "LeftAnti" in text


def test_dictionary_is_broadcast_after_size_check(spark, small):
    docs = spark.read.parquet(f"{small}/account_docs.parquet")
    dic = spark.read.parquet(f"{small}/dictionary_items.parquet")
    assert "BroadcastHashJoin" in plan(dictionary_join(docs, dic, "_td_brand"))
    assert "BroadcastHashJoin" in plan(unmatched_codes(docs, "_td_brand", dic))
    # Over the bound, the planner decides instead of a forced broadcast.
    hinted = dictionary_join(docs, dic, "_td_brand", max_dictionary_rows=10)
    assert "broadcast" not in plan(hinted, "extended").split("== Optimized")[0].lower()


def test_top_k_limits_before_the_shuffle(spark, small):
    events = spark.read.parquet(f"{small}/event_docs.parquet")
    text = plan(top_k(events, ["productid"], "_td_event_duration", 3))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ReadSchema: struct<_td_event_duration:bigint,productid:int>" in text


def test_batch_jobs_run_no_python(spark, small):
    jobs = (
        ev.enrichment_fanout,
        ev.kth_largest_duration,
        ev.dedupe_event_documents,
        pr.amplify_collisions,
        pr.unmatched_brand_codes,
    )
    for job in jobs:
        text = plan(job(spark, small))
        assert "Python" not in text and "ArrowEval" not in text


def test_hash_lookup_reads_one_folder(spark, small):
    out = pr.lookup_profiles_by_product(spark, small)
    text = plan(out)
    location = [l for l in text.splitlines() if l.startswith("Location:")][0]
    assert "/productid_hash=" in location and location.count("productid_hash=") == 1
    filters = [l for l in text.splitlines() if l.startswith("PartitionFilters:")][0]
    assert "productid_hash" in filters


def test_sliding_max_has_no_single_device_window(spark, small):
    text = plan(ev.sliding_max_duration(spark, small), "extended")
    physical = text.split("== Physical Plan ==")[1]
    windows = [l for l in physical.splitlines() if "Window [" in l]
    assert windows
    # Row-level windows are keyed by device and block; the only window keyed
    # by device alone runs over the (device, partition) run table, which has
    # at most one row per partition for any device.
    for line in windows:
        assert "__block" in line or "ORDER BY __part" in line.replace("[__part", "ORDER BY __part")
