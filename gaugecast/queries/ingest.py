"""Queries on raw source documents and the stored reading history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugecast.functions.dates import in_date_range
from gaugecast.operators.documents import INGEST_FIGURES, missing_source_fields
from gaugecast.operators.paging import summarize_page_chains
from gaugecast.operators.readings import deduplicate_readings, find_revised_flows
from gaugecast.plans import ingest
from gaugecast.plans.workspace import Workspace
from gaugecast.queries import REPORT_TIME
from gaugecast.relational import GAUGE_KEYS, aggregate
from gaugecast.sources.inputs import read_input


def flatten_flow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parseable flow pages into typed records, nulling invalid values and concatenating qualifier lists."""
    return ingest.read_flow_pages(Workspace.scratch(spark, data_dir))


def unzip_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each weather response into daily rows if its four arrays are present and of equal length."""
    return ingest.read_weather_responses(Workspace.scratch(spark, data_dir))


def follow_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each download's pagination links from its first page to detect truncation before loading."""
    return summarize_page_chains(read_input(spark, data_dir, "flow_pages"))


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required fields missing from each source document to detect upstream schema changes."""
    pages, responses = (
        read_input(spark, data_dir, name)
        for name in ("flow_pages", "weather_responses")
    )
    return missing_source_fields(pages, responses)


def ingest_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw daily table by joining each gauge's latest download to the latest weather per day.

    Records before the gauge's start date are excluded.
    """
    return ingest.ingest(Workspace.scratch(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw daily table per gauge: date range, provisional rows and rows without weather."""
    return aggregate(ingest_daily_table(spark, data_dir), GAUGE_KEYS, **INGEST_FIGURES)


def merge_fetched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched readings into the stored history and return every row with its change type."""
    return ingest.ingest_and_merge(Workspace.scratch(spark, data_dir), REPORT_TIME)


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to the latest reading per gauge and day, stored for date-range reads."""
    return ingest.compact(Workspace.scratch(spark, data_dir))


def readings_in_span(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 10, 1),
    end: date | None = date(2025, 9, 30),
) -> DataFrame:
    """Return deduplicated readings in an inclusive date range, without reading other dates.

    The range defaults to the last full water year.
    """
    return deduplicate_readings(
        read_input(spark, data_dir, "daily_readings").filter(
            in_date_range("obs_date", start, end)
        )
    )


def provisional_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows changed after publication, with the difference and whether the source marked them as revised."""
    return find_revised_flows(read_input(spark, data_dir, "daily_readings"))
