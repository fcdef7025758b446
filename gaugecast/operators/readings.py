"""Deduplicate the append-only load history into one reading per gauge and day."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugecast.functions.dates import utc_date
from gaugecast.functions.labels import first_matching_label
from gaugecast.functions.numbers import finite_or_null, nan_to_null
from gaugecast.relational import (
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    latest_per_key,
    project,
    require_columns,
)

WEATHER_COLUMNS = ("precip_mm", "tmax_c", "tmin_c")
MEASURES = ("flow_cfs", *WEATHER_COLUMNS)
PROVENANCE_COLUMNS = ("approval_status", "qualifier", "last_modified")
READING_VALUE_COLUMNS = ("flow_cfs", *PROVENANCE_COLUMNS, *WEATHER_COLUMNS)
REQUIRED_COLUMNS = ("reading_id", *GAUGE_DAY_KEYS, *MEASURES)

IS_ESTIMATED = (
    "coalesce(contains(qualifier, 'ESTIMATED') OR contains(qualifier, 'ICE'), false)"
)
IS_PROVISIONAL = "approval_status <=> 'Provisional'"


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace non-finite measures with null, as required for features and statistics."""
    return derive_columns(
        readings, **{column: finite_or_null(column) for column in MEASURES}
    )


def get_latest_deliveries(
    loads: DataFrame, *columns: str, clean: Callable[[str], str] = nan_to_null
) -> DataFrame:
    """Return the latest measures and any extra ``columns`` per gauge and day. NaN measures become null by default.

    Rows are partially aggregated in each task and then shuffled by gauge and date, so a frequently reloaded gauge
    causes no skew and is reduced to one row per day before any grouping by gauge alone.
    """
    selected_columns = list(dict.fromkeys([*REQUIRED_COLUMNS, *columns]))
    require_columns(loads, selected_columns)
    latest = latest_per_key(
        loads.selectExpr(*selected_columns), GAUGE_DAY_KEYS, "reading_id"
    )
    return project(
        latest,
        *GAUGE_DAY_KEYS,
        *columns,
        **{column: clean(column) for column in MEASURES},
    )


def get_current_readings(loads: DataFrame, *columns: str) -> DataFrame:
    """Return the latest deliveries with NaN and infinite measures set to null. This is the input to most operators."""
    return get_latest_deliveries(loads, *columns, clean=finite_or_null)


def filter_newer_deliveries(loads: DataFrame, history: DataFrame) -> DataFrame:
    """Keep deliveries whose gauge and day are not in ``history``, or whose id is higher than the stored one."""
    # Semi-join first to keep most of the history out of the shuffle when the loads are small.
    stored_ids = project(
        history.join(loads, GAUGE_DAY_KEYS, "left_semi"),
        *GAUGE_DAY_KEYS,
        held_id="reading_id",
    )
    return (
        loads.join(stored_ids, GAUGE_DAY_KEYS, "left")
        .filter("(reading_id <= held_id) IS NOT TRUE")
        .drop("held_id")
    )


def deduplicate_readings(loads: DataFrame) -> DataFrame:
    """Return the latest delivery per gauge and day, with the count of distinct deliveries for that day.

    The count needs every id for the day, so counting and selecting the latest row share one shuffle and one sort.
    """
    partition_spec = "PARTITION BY gauge_id, obs_date"
    ranked = derive_columns(
        loads,
        place=f"if(reading_id IS NULL, 0L, dense_rank() OVER ({partition_spec} ORDER BY reading_id DESC))",
    )
    counted = derive_columns(ranked, deliveries=f"max(place) OVER ({partition_spec})")
    latest = get_latest_deliveries(
        counted, "reading_id", *PROVENANCE_COLUMNS, "deliveries"
    )
    return latest.select(
        *GAUGE_DAY_KEYS, "reading_id", *READING_VALUE_COLUMNS, "deliveries"
    )


def compute_upsert_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return each fetched row's upserted values and change type. Both inputs must have one row per gauge and day.

    The fetched flow and provenance always overwrite the stored values. Weather arrives separately and may lag, so
    the stored weather is kept when all fetched weather columns are null.
    """
    previous = project(
        stored,
        *GAUGE_DAY_KEYS,
        "reading_id",
        stored=f"struct({', '.join(READING_VALUE_COLUMNS)})",
    )
    is_weather_missing = f"coalesce({', '.join(WEATHER_COLUMNS)}) IS NULL"
    merged = derive_columns(
        fetched.join(previous, GAUGE_DAY_KEYS, "left"),
        **{
            column: f"if({is_weather_missing}, stored.{column}, {column})"
            for column in WEATHER_COLUMNS
        },
    )
    is_unchanged = " AND ".join(
        f"{column} <=> stored.{column}" for column in READING_VALUE_COLUMNS
    )
    change_type = first_matching_label(
        {"inserted": "stored IS NULL", "unchanged": is_unchanged}, "updated"
    )
    return project(
        merged,
        *GAUGE_DAY_KEYS,
        "reading_id",
        *READING_VALUE_COLUMNS,
        change=change_type,
    )


def find_revised_flows(loads: DataFrame) -> DataFrame:
    """Return the days whose current flow differs from the first published value."""
    deliveries = project(
        loads,
        *GAUGE_DAY_KEYS,
        "reading_id",
        delivery=f"""named_struct(
            'flow', {finite_or_null("flow_cfs")}, 'status', approval_status, 'load_date', {utc_date("loaded_at")},
            'marked', contains(qualifier, 'REVISED') IS TRUE)""",
    )
    days = aggregate(
        deliveries,
        GAUGE_DAY_KEYS,
        first="min_by(delivery, reading_id)",
        current="max_by(delivery, reading_id)",
    )
    return project(
        days.filter("first.flow IS DISTINCT FROM current.flow"),
        *GAUGE_DAY_KEYS,
        first_flow_cfs="first.flow",
        current_flow_cfs="current.flow",
        change_cfs="current.flow - first.flow",
        first_status="first.status",
        current_status="current.status",
        marked_revised="current.marked",
        days_later="datediff(current.load_date, first.load_date)",
    )
