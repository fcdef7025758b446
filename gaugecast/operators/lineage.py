"""Point-in-time snapshots of model training data, and how the current readings differ from them."""

from pyspark.sql import DataFrame

from gaugecast.functions.dates import utc_date
from gaugecast.functions.windows import OVER_GAUGE_BY_DATE
from gaugecast.operators.readings import IS_PROVISIONAL, MEASURES, with_finite_measures
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    latest_per_key,
    project,
    salted_join,
    with_running_aggregates,
)

_COUNT_COLUMNS = ("n_days", "n_provisional", "n_revised")
_LOAD_WINDOW_SPEC = "PARTITION BY gauge_id, obs_date ORDER BY loaded_at"


def with_snapshot_time(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model version with ``snapshot_at``: its training start time, or registration time if unknown."""
    joined = versions.join(runs.select("run_id", "started_at"), "run_id", "left")
    return project(
        joined,
        "run_id",
        "gauge_id",
        "model_version",
        snapshot_at="coalesce(started_at, registered_at)",
    )


def readings_as_of(loads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest delivery per gauge and day as of ``snapshot_at``. Expects one snapshot per gauge."""
    joined = salted_join(
        loads,
        snapshots.select("gauge_id", "snapshot_at"),
        GAUGE_KEYS,
        "trunc(obs_date, 'month')",
    )
    return latest_per_key(
        joined.filter("loaded_at <= snapshot_at").select(loads.columns),
        GAUGE_DAY_KEYS,
        "reading_id",
    )


def compute_data_lineage(loads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each snapshot's total and provisional days, and the days revised, backfilled or appended since.

    Snapshots are never materialized. Each load is reduced to count deltas, whose running sums are read at each
    snapshot time, so the cost scales with loads plus versions rather than their product.
    """
    timeline = with_running_aggregates(
        _compute_load_deltas(loads).unionByName(snapshots, allowMissingColumns=True),
        **{name: ("sum", f"coalesce({name}, 0)") for name in _COUNT_COLUMNS},
        last_date=("max", "last_date"),
        keys=GAUGE_KEYS,
        order="snapshot_at",
        block=utc_date("snapshot_at"),
    )
    current_days = loads.select(*GAUGE_DAY_KEYS).distinct()
    day_ranks = project(
        current_days,
        "gauge_id",
        last_date="obs_date",
        through_last=f"row_number() {OVER_GAUGE_BY_DATE}",
    )
    metrics = salted_join(
        timeline.filter("run_id IS NOT NULL"),
        day_ranks,
        ["gauge_id", "last_date"],
        "run_id",
        "left",
    )
    current_counts = salted_join(
        snapshots,
        aggregate(current_days, GAUGE_KEYS, n_today="count(*)"),
        GAUGE_KEYS,
        "run_id",
    )
    return project(
        metrics.join(current_counts.select("run_id", "n_today"), "run_id", "left"),
        *(*snapshots.columns, "n_days", "last_date", "n_provisional", "n_revised"),
        n_backfilled="coalesce(through_last, 0) - n_days",
        n_newer="coalesce(n_today, 0) - coalesce(through_last, 0)",
    )


def _compute_load_deltas(loads: DataFrame) -> DataFrame:
    reading_struct = f"struct(reading_id, {IS_PROVISIONAL} AS provisional, struct({', '.join(MEASURES)}) AS measures)"
    days = derive_columns(
        aggregate(
            with_finite_measures(loads),
            [*GAUGE_DAY_KEYS, "loaded_at"],
            delivered=f"max({reading_struct})",
        ),
        known=f"max(delivered) OVER ({_LOAD_WINDOW_SPEC})",
        today=f"max(delivered) OVER ({_LOAD_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    days = derive_columns(days, n_days="1", n_provisional="int(known.provisional)")
    days = derive_columns(days, n_revised="int(known.measures != today.measures)")
    deltas = derive_columns(
        days,
        **{
            name: f"{name} - lag({name}, 1, 0) OVER ({_LOAD_WINDOW_SPEC})"
            for name in _COUNT_COLUMNS
        },
    )
    sum_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    return aggregate(
        deltas,
        ["gauge_id", "loaded_at AS snapshot_at"],
        **sum_exprs,
        last_date="max(obs_date)",
    )
