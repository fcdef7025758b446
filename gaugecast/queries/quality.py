"""Data quality queries for stored readings and forecast requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators.quality import (
    find_date_gaps,
    compute_null_rates,
    run_quality_checks,
)
from gaugecast.operators.requests import find_request_violations
from gaugecast.plans.quality import quarantine
from gaugecast.plans.workspace import Workspace
from gaugecast.queries import REPORT_TIME
from gaugecast.sources.inputs import read_available_columns, read_input


def validate_gauges(
    spark: SparkSession, data_dir: str, check_date: date = REPORT_TIME.date()
) -> DataFrame:
    """Run data quality checks and return each gauge's pass/fail result and first failed check, if any."""
    raw_readings = read_available_columns(spark, data_dir, "daily_readings")
    return run_quality_checks(
        raw_readings, read_input(spark, data_dir, "gauges"), check_date
    ).drop("reason")


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each gauge's readings. Gaps silently shift lags and rolling windows."""
    return find_date_gaps(read_input(spark, data_dir, "daily_readings"))


def recent_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates over each gauge's latest year, since full-history rates can hide an outage."""
    return compute_null_rates(read_input(spark, data_dir, "daily_readings"))


def quarantine_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine out-of-range current readings (e.g. sentinel values or wrong units), one row per violated rule."""
    return quarantine(Workspace.scratch(spark, data_dir))


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecast request violations: too few observations, missing fields, invalid dates and out-of-range values."""
    return find_request_violations(read_input(spark, data_dir, "forecast_requests"))
