"""Exploratory queries on gauge readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators import exploration
from gaugecast.operators.features import PERSISTENCE, select_feature_rows
from gaugecast.queries.inputs import readings
from gaugecast.sources.inputs import read_input


def record_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's date range, null counts, flow statistics and period of provisional data."""
    return exploration.summarize_gauges(read_input(spark, data_dir, "daily_readings"))


def provenance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gauge's days by approval status and by qualifier, including nulls."""
    return exploration.count_labels(read_input(spark, data_dir, "daily_readings"))


def estimated_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of days with estimated or ice-affected flow per gauge and calendar month."""
    return exploration.monthly_estimated_fraction(
        read_input(spark, data_dir, "daily_readings")
    )


def monthly_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of flow per gauge and calendar month to show seasonality."""
    return exploration.monthly_boxplot_stats(readings(spark, data_dir))


def flow_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin histograms of raw and log flow per gauge to show why the target is log-transformed."""
    return exploration.flow_bins(readings(spark, data_dir))


def driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flow, rain and temperature predictors by their absolute correlation with each gauge's next-day log flow."""
    return exploration.rank_flow_drivers(
        select_feature_rows(readings(spark, data_dir), *exploration.FLOW_DRIVERS)
    )


def persistence_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of current and next-day log flow to show how well persistence predicts each gauge."""
    return exploration.flow_lag_histogram(
        select_feature_rows(readings(spark, data_dir), PERSISTENCE)
    )


def rain_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's relative flow in the days around its heaviest rainfall events."""
    return exploration.rain_response(readings(spark, data_dir))


def recent_hydrograph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's last two years of flow and rainfall, with its all-time median flow."""
    return exploration.latest_hydrograph(readings(spark, data_dir))


def event_hydrograph(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 6, 1),
    end: date = date(2026, 7, 31),
) -> DataFrame:
    """Return each gauge's flow and rainfall in the weeks around a known flood, with its all-time median flow."""
    return exploration.date_range_hydrograph(readings(spark, data_dir), start, end)


def approx_network_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide quartiles and extremes of flow, rain and temperature per calendar month using sketches."""
    return exploration.network_quantiles(readings(spark, data_dir))
