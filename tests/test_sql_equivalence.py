"""Every job that has a plain SQL statement of its result returns exactly its rows."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same
from tidemark.plans import event_jobs as ev
from tidemark.plans import profile_jobs as pr
from tidemark.plans import snapshot_jobs as sn
from tidemark.streaming import stream_jobs as st

CASES = [
    (ev.sliding_max_duration, ev.SLIDING_MAX_DURATION_SQL),
    (ev.kth_largest_duration, ev.KTH_LARGEST_DURATION_SQL),
    (ev.top_k_durations, ev.TOP_K_DURATIONS_SQL),
    (ev.dedupe_event_documents, ev.DEDUPED_EVENTS_SQL),
    (ev.enrichment_fanout, ev.ENRICHMENT_FANOUT_SQL),
    (ev.unmatched_events, ev.UNMATCHED_EVENTS_SQL),
    (ev.device_retention, ev.DEVICE_RETENTION_SQL),
    (ev.enrich_event_documents, ev.ENRICHED_EVENTS_SQL),
    (ev.export_enriched_parquet, ev.ENRICHED_EVENTS_SQL),
    (ev.replace_partitioned_table, ev.PARTITIONED_EVENTS_SQL),
    (ev.load_action_documents, ev.ACTIONS_SQL),
    (ev.synthesize_event_day, ev.SYNTHESIZED_EVENTS_SQL),
    (ev.load_legacy_actions, ev.LEGACY_ACTIONS_SQL),
    (ev.refresh_behaviour_table, ev.BEHAVIOUR_TABLE_SQL),
    (ev.export_documents_parquet, ev.EXPORTED_DOCUMENTS_SQL),
    (ev.enrich_on_profile_key, ev.PROFILE_KEY_ENRICHED_SQL),
    (ev.event_day_mismatch, ev.EVENT_DAY_MISMATCH_SQL),
    (ev.build_sessions, ev.SESSIONS_SQL),
    (ev.conversion_funnel, ev.CONVERSION_FUNNEL_SQL),
    (ev.enrich_events_as_of, ev.AS_OF_EVENTS_SQL),
    (pr.build_keyed_profiles, pr.KEYED_PROFILES_SQL),
    (sn.sync_through_rewind, sn.SYNC_THROUGH_REWIND_SQL),
    (pr.unmatched_brand_codes, pr.UNMATCHED_BRAND_CODES_SQL),
    (pr.lookup_profiles_by_product, pr.PRODUCT_LOOKUP_SQL),
    (pr.load_profile_documents, pr.PROFILE_LOAD_SQL),
    (pr.publish_brand_matches, pr.BRAND_MATCHES_SQL),
    (pr.export_profiles_to_database, pr.PROFILE_EXPORT_SQL),
    (pr.clone_profile_layout, pr.EMPTY_PROFILE_TWIN_SQL),
    (pr.refresh_slim_profiles, pr.SLIM_PROFILES_SQL),
    (pr.keyed_insert_violations, pr.KEY_VIOLATIONS_SQL),
    (pr.load_profiles_skip_bad, pr.GOOD_STAGED_PROFILES_SQL),
    (pr.rejected_profile_rows, pr.REJECTED_PROFILE_VALUES_SQL),
    (pr.rekey_profiles, pr.REKEYED_PROFILES_SQL),
    (pr.amplify_profiles, pr.AMPLIFIED_PROFILES_SQL),
    (pr.amplify_collisions, pr.AMPLIFY_COLLISIONS_SQL),
    (sn.snapshot_diff, sn.SNAPSHOT_DIFF_SQL),
    (sn.snapshot_key_versions, sn.SNAPSHOT_KEY_VERSIONS_SQL),
    (sn.sync_tick_plan, sn.SYNC_TICK_PLAN_SQL),
    (sn.missed_late_changes, sn.MISSED_LATE_CHANGES_SQL),
    (sn.null_key_snapshot_rows, sn.NULL_KEY_SNAPSHOT_ROWS_SQL),
    (sn.duplicate_snapshot_keys, sn.DUPLICATE_SNAPSHOT_KEYS_SQL),
    (sn.read_current_snapshot, sn.CURRENT_SNAPSHOT_SQL),
    (sn.read_previous_snapshot, sn.PREVIOUS_SNAPSHOT_SQL),
    (sn.sync_device_profiles, sn.SYNCED_SLOT_SQL),
    (sn.bootstrap_device_snapshot, sn.BOOTSTRAP_SNAPSHOT_SQL),
    (sn.templated_refresh, sn.TEMPLATED_REFRESH_SQL),
    (sn.resume_device_sync, sn.RESUMED_CURSOR_SQL),
    (sn.full_reload_device_profiles, sn.FULL_RELOAD_SQL),
    (sn.copy_keyed_table, sn.DEVICE_PROFILES_SQL),
    (sn.range_layout_profiles, sn.DEVICE_PROFILES_SQL),
    (sn.compact_snapshot_table, sn.COMPACTED_SNAPSHOTS_SQL),
    (st.stream_enrich_events, ev.ENRICHED_EVENTS_SQL),
    (st.running_kth_largest, ev.KTH_LARGEST_DURATION_SQL),
    (st.stream_sliding_max, ev.SLIDING_MAX_DURATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
