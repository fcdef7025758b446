"""Tests for the sorts, shuffles and memory usage that determine whether jobs scale to a large gauge network."""

import re
from datetime import date

import pyarrow as pa
import pytest
from gaugecast.operators.training import batch_gauges_for_fitting
from gaugecast.queries import streams
from gaugecast.session import WINDOW_BUFFER_SETTING, in_memory_window_buffer
from tests import builders as make


@pytest.fixture
def served(workspace) -> str:
    """Return an input directory with a long-history and a short-history gauge, each with a champion model.

    The prediction log starts before the short history does.
    """
    return workspace(
        gauges=[make.gauge_row(1), make.gauge_row(2)],
        daily_readings=make.gauge_readings(1, 600) + make.gauge_readings(2, 60),
        model_versions=[make.model_version(1, 1), make.model_version(2, 1)],
        champion_moves=[make.champion_change(1, 1), make.champion_change(2, 1)],
        prediction_log=make.scores(1, 300, 0.1) + make.scores(2, 300, 0.1),
    ).input_dir


def feature_sorts_and_shuffles(plans: dict[str, str], table: str) -> list[str]:
    """Return the Sort and Exchange nodes between the predictor windows and MapInArrow in a table's write plans."""
    subplans = [
        plan.partition("MapInArrow")[2]
        for path, plan in plans.items()
        if table in path and "MapInArrow" in plan
    ]
    assert subplans
    return [
        node
        for plan in subplans
        for node in re.findall(r"Sort \[|Exchange", plan.partition("lag(")[0])
    ]


def test_window_buffer_supports_overlapping_contexts_and_preserves_session_override(
    spark,
):
    session = spark.newSession()
    session.conf.unset(WINDOW_BUFFER_SETTING)
    first_context = in_memory_window_buffer(session)
    first_context.__enter__()
    with in_memory_window_buffer(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(WINDOW_BUFFER_SETTING, None)
    assert session.conf.get(WINDOW_BUFFER_SETTING, None) is None
    session.conf.set(WINDOW_BUFFER_SETTING, "7")
    with in_memory_window_buffer(session):
        assert session.conf.get(WINDOW_BUFFER_SETTING) == "7"
    assert session.conf.get(WINDOW_BUFFER_SETTING) == "7"


def test_replay_does_not_cache_history_to_find_latest_rows(
    spark, served, written_plans
):
    assert streams.replay_daily_ticks(spark, served, date(2026, 8, 28)).count() == 4
    history_plans = [
        plan
        for path, plan in written_plans.items()
        if re.search("/replay_(days|window)/", path)
    ]
    assert history_plans and not any(
        "InMemoryTableScan" in plan for plan in history_plans
    )


def test_fitting_batches_short_histories_and_isolates_long_ones():
    gauges = [pa.table({"day": range(days)}) for days in [31] * 70 + [30_000, 31]]
    assert [len(batch) for batch in batch_gauges_for_fitting(gauges)] == [64, 6, 1, 1]


def gauge_partition_counts(plan: str) -> set[int]:
    """Return the partition counts of the shuffles by gauge ID upstream of MapInArrow."""
    return set(
        map(
            int,
            re.findall(
                r"hashpartitioning\((?:model_)?gauge_id, (\d+)",
                plan.partition("MapInArrow")[2],
            ),
        )
    )
