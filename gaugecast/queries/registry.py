"""Queries on the model registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators import registry
from gaugecast.operators.lineage import compute_data_lineage, with_snapshot_time
from gaugecast.operators.scoring import holdout_metrics, score_features, version_metrics
from gaugecast.plans.workspace import Workspace
from gaugecast.queries import REPORT_TIME
from gaugecast.queries.inputs import readings
from gaugecast.relational import GAUGE_KEYS, aggregate
from gaugecast.sources.inputs import read_input


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in table_names]


def current_champions(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each gauge's champion model and whether it is due for retraining based on age alone."""
    tables = _read_tables(
        spark, data_dir, "gauges", "model_versions", "champion_moves", "training_runs"
    )
    return registry.champion_states(*tables, now)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's ten latest model versions with recorded metrics, promotion results and serving status."""
    return registry.version_history(
        *_read_tables(
            spark, data_dir, "model_versions", "champion_moves", "training_runs"
        )
    )


def training_data_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model version's training data and count the readings revised or added since training."""
    snapshots = with_snapshot_time(
        *_read_tables(spark, data_dir, "model_versions", "training_runs")
    )
    return compute_data_lineage(
        read_input(spark, data_dir, "daily_readings"), snapshots
    )
