"""Physical plans of the built-in jobs: native code only, no cartesian products,
no window over unpartitioned full data, and filters pushed into the scans."""

import os
import re

import pytest

from eventide.plans import messages as M
from eventide.plans import payments as P
from eventide.plans import people as PE
from eventide.plans import sensors as S
from eventide.plans import shapes as H
from eventide.plans import text as T
from eventide.plans import web as W

NATIVE_JOBS = [
    P.fraud_small_then_large, P.fraud_small_then_large_timeout, P.count_window_average_cents, P.running_account_balance,
    P.global_arrival_numbering, P.tumbling_max_amount, P.top_accounts_by_day, P.account_balance_upsert,
    W.page_view_sessions, W.page_view_hop_counts, W.page_view_counts_late_dropped, W.click_through_by_placement_hourly,
    W.impression_click_interval_join, S.sensor_item_enrichment_changelog, H.shape_rule_pairs, H.rule_match_counts,
    PE.cheap_purchases_join, PE.revenue_per_country, M.daily_message_backup_parts, M.message_counts_per_sender_daily,
    M.json_event_kind_counts, M.checkpointed_record_counter, T.running_word_count, T.word_count_top_k_daily,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_native_plan(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m:
            assert m.group(1).strip(), f"window without partition keys: {line[:200]}"


def test_topic_filter_reaches_scan(spark, folder):
    plan = _plan(T.tokenize_lower(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,text-lines)" in plan


def test_projection_prunes_columns(spark, folder):
    plan = _plan(P.fraud_alert_every_transaction(spark, folder))
    assert re.search(r"ReadSchema: struct<txn_id:bigint,account_id:bigint>", plan)


def test_price_filter_pushed_below_joins(spark, folder):
    plan = _plan(PE.cheap_purchases_join(spark, folder))
    assert "LessThan(price,40.0)" in plan


def test_ordered_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(P.fraud_small_then_large(spark, folder))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas and all("event_time_ms" not in s for s in schemas)


def test_minute_stats_read_only_needed_columns(spark, folder):
    plan = _plan(S.sensor_line_minute_stats(spark, folder))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas and all("sensor_id" not in s and "arrival_ts" not in s for s in schemas)
