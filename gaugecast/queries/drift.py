"""Queries on distribution drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators import drift, drift_studies
from gaugecast.operators.readings import MEASURES
from gaugecast.operators.seasons import newest_sides
from gaugecast.plans.calibrate import half_yearly_ends
from gaugecast.queries import REPORT_TIME
from gaugecast.queries.inputs import readings, scores
from gaugecast.relational import GAUGE_DAY_KEYS

HALF_YEARLY_ENDS = tuple(half_yearly_ends(REPORT_TIME.date()))


def seasonal_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's last 90 days and the reference rows from the same season in the previous ten years."""
    return newest_sides(readings(spark, data_dir)).selectExpr(
        *GAUGE_DAY_KEYS, "side", *MEASURES
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each gauge's four monitored inputs against the seasonal baseline, with per-input thresholds."""
    return drift.compute_input_drift(newest_sides(readings(spark, data_dir))).drop(
        "as_of"
    )


def output_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target and prediction drift. These metrics are informational and do not trigger alerts."""
    return drift.compute_output_drift(scores(spark, data_dir))


def regression_quality_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast errors in the last 90 days with those from the same season in previous years."""
    return drift.compute_error_drift(scores(spark, data_dir))


def psi_by_window_width(
    spark: SparkSession, data_dir: str, peak_date: date = date(2026, 7, 4)
) -> DataFrame:
    """Compute PSI for windows ending at a flood's peak, to show how wider windows dilute the drift signal."""
    return drift_studies.compare_window_widths(readings(spark, data_dir), peak_date)


def clean_window_sweep(
    spark: SparkSession, data_dir: str, end_dates: Sequence[date] = HALF_YEARLY_ENDS
) -> DataFrame:
    """Run the drift test on half-yearly historical windows to check for false alarms on normal data."""
    return drift.compute_drift_at_dates(readings(spark, data_dir), end_dates)


def calibrate_psi_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each configured drift threshold with the maximum PSI across each gauge's historical windows."""
    return drift_studies.evaluate_psi_limits(clean_window_sweep(spark, data_dir))


def daily_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift test as of every day in each gauge's history."""
    return drift.compute_daily_drift(readings(spark, data_dir))


def corruption_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per gauge whether the drift test detects injected faults: a low temperature bias, 5x rain or 10x flow."""
    return drift_studies.simulate_sensor_faults(readings(spark, data_dir))


def reference_choice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest window against three baselines to distinguish seasonality from drift."""
    return drift_studies.compare_drift_baselines(readings(spark, data_dir))


def psi_null_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often PSI exceeds 0.2 by chance alone, per gauge and sample size."""
    return drift_studies.estimate_false_alarm_rates(readings(spark, data_dir))


def approx_network_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift for each input pooled across all gauges to detect network-wide faults."""
    return drift.compute_network_drift(readings(spark, data_dir))
