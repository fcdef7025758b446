"""Queries that run a streaming job over all available input and return its output table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugecast.plans.workspace import Workspace
from gaugecast.queries import REPORT_TIME
from gaugecast.streaming.readings import (
    follow_features,
    follow_loads,
    stream_daily_flows,
)
from gaugecast.streaming.replay import replay
from gaugecast.streaming.scores import stream_settled_forecasts, stream_retrain_triggers
from gaugecast.streaming.service import serve_requests, stream_decisions


def replay_daily_ticks(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 8, 1),
    now: datetime = REPORT_TIME,
    ticks_per_batch: int = 16,
) -> DataFrame:
    """Return the monitoring signals and decision for each replayed day, using only data available as of that day."""
    return replay(
        Workspace.scratch(spark, data_dir), start_date, now, ticks_per_batch
    ).select(
        "gauge_id",
        "as_of",
        "prediction",
        "pi",
        "quality_passed",
        "is_anomaly",
        "drift_share",
        "status",
        "action",
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily flows as pages arrive, using the latest page for each day regardless of arrival order."""
    return stream_daily_flows(Workspace.scratch(spark, data_dir))


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, incomplete and out-of-range readings per gauge and load date as loads arrive."""
    return follow_loads(Workspace.scratch(spark, data_dir))


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each gauge's latest feature row for forecasting, handling late-arriving and revised readings."""
    return follow_features(Workspace.scratch(spark, data_dir))


def stream_settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's error when the next day's flow arrives, and recompute it if either is revised."""
    return stream_settled_forecasts(Workspace.scratch(spark, data_dir))


def stream_retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each gauge's latest rolling PI and retraining flag as scores arrive."""
    return stream_retrain_triggers(Workspace.scratch(spark, data_dir))


def stream_recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each gauge's eight most recent monitoring decisions for the on-call engineer."""
    return stream_decisions(Workspace.scratch(spark, data_dir))


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process forecast requests as they arrive and return hourly counts of served and rejected requests."""
    return serve_requests(Workspace.scratch(spark, data_dir))
