"""Forecast skill queries over the prediction log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugecast.functions.dates import timestamp_literal
from gaugecast.operators import skill
from gaugecast.plans.monitor import merge_scores
from gaugecast.plans.workspace import Workspace
from gaugecast.queries.inputs import readings, scores
from gaugecast.sources.inputs import read_input


def upsert_prediction_history(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the prediction history up to ``cutoff``, then upsert later scores, keeping the latest score per day."""
    workspace = Workspace.scratch(spark, data_dir)
    prediction_log = workspace.input("prediction_log")
    merge_scores(
        workspace, prediction_log.filter(f"scored_at < {timestamp_literal(cutoff)}")
    )
    return merge_scores(
        workspace, prediction_log.filter(f"scored_at >= {timestamp_literal(cutoff)}")
    )


def run_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, NSE and PI per model run. All are null if any day in the run lacks a valid prediction."""
    return skill.run_metrics(read_input(spark, data_dir, "prediction_log"))


def persistence_baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-gauge metrics for the persistence baseline (tomorrow equals today), which every model must beat."""
    return skill.persistence_metrics(readings(spark, data_dir))


def overall_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NSE and PI over each gauge's full prediction history, across all model runs."""
    return skill.skill_by_key(scores(spark, data_dir))


def monthly_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly NSE and PI, flagging months with a positive NSE that underperform the persistence baseline."""
    return skill.monthly_skill(scores(spark, data_dir))


def skill_by_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down forecast skill by whether readings are estimated, ice-affected or provisional."""
    return skill.provenance_skill(
        scores(spark, data_dir), read_input(spark, data_dir, "daily_readings")
    )


def rolling_persistence_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rolling PI over each gauge's last 90 scores, which is used to trigger retraining."""
    return skill.rolling_skill(scores(spark, data_dir))


def calibrate_pi_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retraining trigger's false-alarm rate and a suggested threshold for three window sizes."""
    return skill.false_alarm_rates(scores(spark, data_dir))


def pi_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode in which a gauge's forecasts underperformed persistence, with its length and minimum PI."""
    return skill.breach_episodes(rolling_persistence_index(spark, data_dir))
