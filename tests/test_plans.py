"""Tests for the physical plan properties that determine whether queries scale to a large, skewed gauge network."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from gaugecast.operators.features import build_feature_matrix, get_features_in_range
from gaugecast.operators.readings import get_current_readings
from gaugecast.operators.requests import score_requests
from gaugecast.operators.scoring import score_features
from gaugecast.plans.workspace import Workspace
from gaugecast.queries import drift, ingest, quality, registry
from gaugecast.session import cached_by_gauge, estimate_num_partitions
from gaugecast.sources.inputs import read_input


def executed_plan(df: DataFrame) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def shuffle_keys(df: DataFrame) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", executed_plan(df))[
        ::-1
    ]


@pytest.mark.parametrize(
    ("kept", "reducer"),
    [([], "partial_max_by"), (["qualifier"], "WindowGroupLimit.*Partial")],
)
def test_features_run_in_jvm_and_deduplicate_before_shuffle(
    spark, network, kept, reducer
):
    readings_df = get_current_readings(
        read_input(spark, network, "daily_readings"), *kept
    )
    plan = executed_plan(build_feature_matrix(readings_df, keep=kept))
    assert "Arrow" not in plan and "approval_status" not in plan
    assert re.search(
        rf"Exchange hashpartitioning\(gauge_id, obs_date.*\n.*{reducer}", plan
    )


def test_scoring_does_not_shuffle_features(spark, network):
    ws = Workspace.scratch(spark, network)
    plan = executed_plan(
        score_features(get_features_in_range(ws.readings()), ws.champions())
    )
    assert "Exchange" not in plan[: plan.rindex("lag(")]


def test_windows_over_gauge_partitioned_cache_do_not_shuffle(spark, network):
    with cached_by_gauge(Workspace.scratch(spark, network).readings()) as readings_df:
        plan = executed_plan(build_feature_matrix(readings_df))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_partition_estimate_ranges_from_default_parallelism_to_shuffle_partitions(
    spark,
):
    small_df = spark.range(10)
    large_df = spark.range(10**15)
    assert (
        estimate_num_partitions(small_df) == spark.sparkContext.defaultParallelism == 2
    )
    assert (
        estimate_num_partitions(large_df)
        == estimate_num_partitions(large_df.join(large_df, "id"))
        == 3
    )


def test_requests_are_never_shuffled_by_gauge_alone(spark, network):
    ws = Workspace.scratch(spark, network)
    responses_df = score_requests(ws.input("forecast_requests"), ws.champions())
    assert shuffle_keys(responses_df)[-2:] == ["request_id", "gauge_id, salt"]


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, network):
    plan = executed_plan(drift.psi_by_window_width(spark, network))
    assert "LessThanOrEqual(obs_date,2026-07-04)" in plan and "precip_mm" not in plan


def test_date_range_is_pushed_down_to_scan(spark, network):
    assert "GreaterThanOrEqual(obs_date,2024-10-01)" in executed_plan(
        ingest.readings_in_span(spark, network)
    )
    plan = executed_plan(
        Workspace.scratch(spark, network).readings(date(2026, 1, 1), date(2026, 6, 30))
    )
    pushed_filters = re.findall(
        r"FileScan parquet \[[^]]*flow_cfs.*PushedFilters: (.*)", plan
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(obs_date" in filters for filters in pushed_filters
    )
