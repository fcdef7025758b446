"""Current reading and score views shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators.readings import get_current_readings
from gaugecast.operators.skill import get_current_scores
from gaugecast.sources.inputs import read_input


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each gauge and day."""
    return get_current_readings(read_input(spark, data_dir, "daily_readings"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each gauge and day."""
    return get_current_scores(read_input(spark, data_dir, "prediction_log"))
