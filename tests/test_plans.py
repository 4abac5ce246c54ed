"""Physical-plan checks: filters reach the scans, columns are pruned, and only the record
codecs and the streaming state run Python."""

import pytest

from apptrail.plans import (attribution, devices, log_reports, metrics, push_audience, regions,
                            store)

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "AggregateInPandas")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    push_audience.push_labels_job, push_audience.cohort_members_job, regions.region_targets_job,
    metrics.user_metrics_job, metrics.ad_click_rate_job, store.lookup_rows_json_job,
    devices.roll_device_snapshot_job, attribution.channel_new_devices_job,
    log_reports.log_quality_report_job,
])
def test_no_python_and_no_cartesian(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in BAD_JOINS), plan


def test_day_filters_reach_the_scan(spark, sf_small):
    plan = _plan(push_audience.push_labels_job(spark, sf_small))
    assert "EqualTo(dt,20240314)" in plan
    assert "GreaterThanOrEqual(dt,20240308), LessThanOrEqual(dt,20240313), Or(EqualTo(dt," in plan


def test_cohorts_read_each_table_once(spark, sf_small):
    plan = _plan(push_audience.device_cohort_flags_job(spark, sf_small))
    for table in ("app_log", "device_daily", "registrations", "account_devices", "sign_ins"):
        assert plan.count(f"/{table}.parquet") == 1, plan


def test_nested_columns_are_pruned(spark, sf_small):
    plan = _plan(metrics.ad_click_rate_job(spark, sf_small))
    assert "ReadSchema: struct<uid:struct<uuid:string>,event:string,dt:int>" in plan


def test_first_row_per_adid_is_an_aggregate(spark, sf_small):
    # the earliest row per advertising id is a partial aggregate, not a sorted window
    plan = _plan(regions.region_targets_job(spark, sf_small))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan or "ObjectHashAggregate" in plan
