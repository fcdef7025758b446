"""Queries on extreme flows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators.decisions import event_decisions
from gaugecast.operators.events import flood_spells, flow_anomalies
from gaugecast.queries.inputs import readings, scores


def seasonal_flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's flow with the 99th percentile for the same season in the previous ten years."""
    return flow_anomalies(readings(spark, data_dir))


def flood_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous days into flood events, with their peaks, for manual review."""
    return flood_spells(seasonal_flow_anomalies(spark, data_dir))


def flood_replay(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 6, 26),
    end: date = date(2026, 7, 12),
) -> DataFrame:
    """Return the anomaly threshold, forecast skill and monitoring decision for each day of a flood.

    An anomaly on its own is flagged but never triggers retraining.
    """
    return event_decisions(
        readings(spark, data_dir), scores(spark, data_dir), start, end
    )
