"""Input, output and error drift, measured against the same season in previous years.

Drift alone does not justify retraining: a wet spring shifts the input distribution while the model remains valid.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import DEFAULTS, MonitorLimits
from gaugecast.functions.dates import in_date_range
from gaugecast.functions.labels import explode_rows
from gaugecast.functions.numbers import double_literal
from gaugecast.functions.skill import ERROR, METRICS
from gaugecast.kernels.samples import PSI_BINS
from gaugecast.operators.seasons import newest_sides
from gaugecast.operators.stability import (
    SIDES,
    psi_term,
    collect_side_values,
    monitored_columns_psi,
    window_psi,
    with_psi,
    with_drift_share,
    with_drift_verdicts,
)
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    project,
)

SKETCH_ACCURACY = 10_000
ERROR_METRICS = {
    "mean_error": f"avg({ERROR})",
    "mae": METRICS["mae"],
    "rmse": METRICS["rmse"],
    "r2": METRICS["nse"],
}

_HAS_OUTCOME = "prediction IS NOT NULL AND actual IS NOT NULL"


def compute_input_drift(
    sides: DataFrame, limits: MonitorLimits = DEFAULTS.monitor
) -> DataFrame:
    """Compare the latest window with its seasonal reference per gauge and monitored column, given ``newest_sides`` output."""
    psi = monitored_columns_psi(sides, ["gauge_id", "as_of"], limits)
    return with_drift_verdicts(psi.drop("reference_rows"), GAUGE_KEYS, limits)


def compute_output_drift(
    scores: DataFrame, limits: MonitorLimits = DEFAULTS.monitor
) -> DataFrame:
    """Compute target and prediction drift. Neither has a calibrated threshold, so neither contributes to alarms."""
    sides = newest_sides(
        project(
            scores.filter(_HAS_OUTCOME), *GAUGE_DAY_KEYS, "prediction", target="actual"
        ),
        limits,
    )
    values = collect_side_values(sides, ["gauge_id", "as_of"], ["target", "prediction"])
    return project(
        with_psi(values, limits.min_values),
        *("gauge_id", "column_name", "as_of", "n_current", "n_reference", "psi"),
        drifted=f"psi >= {double_literal(limits.textbook_psi_limit)}",
    )


def compute_error_drift(
    scores: DataFrame, limits: MonitorLimits = DEFAULTS.monitor
) -> DataFrame:
    """Compute forecast error metrics for the latest window and its seasonal reference, where both have enough rows."""
    return _compute_window_errors(
        newest_sides(scores.filter(_HAS_OUTCOME), limits), limits
    )


def build_drift_report(
    scored_sides: DataFrame,
    input_drift: DataFrame,
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Build one drift report row per gauge from scored ``newest_sides`` rows and ``compute_input_drift`` output.

    The report covers input, target and prediction drift, plus error metrics for the current and reference windows.
    """
    keys = ["gauge_id", "as_of"]
    output_columns = ("target", "prediction")
    sides = derive_columns(scored_sides, target="actual").repartition("gauge_id")
    report = aggregate(
        with_psi(
            collect_side_values(sides, [*keys, "run_id"], output_columns),
            limits.min_values,
        ),
        [*keys, "run_id"],
        **{f"n_{side}": f"max(n_{side})" for side in SIDES},
        **_psi_columns(output_columns),
    )
    errors = aggregate(
        _compute_window_errors(sides.filter(_HAS_OUTCOME), limits),
        GAUGE_KEYS,
        **{
            f"{side}_{name}": f"max({name}) FILTER (WHERE side = '{side}')"
            for side in SIDES
            for name in ERROR_METRICS
        },
    )
    input_drift = aggregate(
        input_drift,
        GAUGE_KEYS,
        drift_share="max(drift_share)",
        **_psi_columns(limits.psi_limits),
    )
    drift_flags = {
        f"{column}_drifted": f"psi_{column} >= {double_literal(limits.textbook_psi_limit)}"
        for column in output_columns
    }
    return derive_columns(
        report.join(input_drift, GAUGE_KEYS).join(errors, GAUGE_KEYS, "left"),
        **drift_flags,
    )


def _psi_columns(columns: Iterable[str]) -> dict[str, str]:
    return {
        f"psi_{column}": f"max(psi) FILTER (WHERE column_name = '{column}')"
        for column in columns
    }


def _compute_window_errors(sides: DataFrame, limits: MonitorLimits) -> DataFrame:
    errors = aggregate(sides, ["gauge_id", "side"], n_rows="count(*)", **ERROR_METRICS)
    n_valid_sides = (
        f"count_if(n_rows >= {limits.min_values}) OVER (PARTITION BY gauge_id)"
    )
    return (
        derive_columns(errors, large_sides=n_valid_sides)
        .filter("large_sides = 2")
        .drop("large_sides")
    )


def compute_drift_at_dates(
    readings: DataFrame,
    end_dates: Sequence[date],
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Run the drift test on windows ending on the given dates, keeping those with enough data in every column."""
    daily_readings = readings.filter(
        in_date_range("obs_date", None, max(end_dates))
    ).select(*GAUGE_DAY_KEYS, *limits.psi_limits)
    return _compute_measurable_drift(daily_readings, lambda _: end_dates, limits)


def compute_daily_drift(
    readings: DataFrame,
    condition: str = "true",
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Run the drift test as of each day that satisfies the SQL predicate ``condition`` and has enough data."""
    daily_readings = project(
        readings, *GAUGE_DAY_KEYS, *limits.psi_limits, judged=f"({condition}) IS TRUE"
    )
    drift = _compute_measurable_drift(
        daily_readings,
        lambda history: history["obs_date"].filter(history["judged"]),
        limits,
    )
    return drift.withColumnRenamed("window_end", "as_of")


def _compute_measurable_drift(
    daily_readings: DataFrame,
    get_end_dates: Callable[[pa.Table], ArrayLike],
    limits: MonitorLimits,
) -> DataFrame:
    columns = list(limits.psi_limits)
    psi = window_psi(
        daily_readings, columns, get_end_dates, [limits.drift_window_days], limits
    )
    predicates = (
        f"n_current_{column} >= {limits.min_values} AND psi_{column} IS NOT NULL"
        for column in columns
    )
    psi = psi.filter(" AND ".join(predicates)).select(
        "gauge_id", "window_end", *(f"psi_{column}" for column in columns)
    )
    return with_drift_share(psi, limits)


def compute_network_drift(
    readings: DataFrame, limits: MonitorLimits = DEFAULTS.monitor
) -> DataFrame:
    """Compute drift for each monitored column, pooled across all gauges.

    The pooled reference is unbounded in size, so its deciles come from a mergeable sketch. The bin counts are exact.
    """
    unpivot_expr = explode_rows(
        *(
            {"column_name": f"'{column}'", "value": column}
            for column in limits.psi_limits
        )
    )
    values = newest_sides(readings, limits).selectExpr("side", unpivot_expr)
    quantiles = ", ".join(double_literal(k / PSI_BINS) for k in range(1, PSI_BINS))
    deciles = f"percentile_approx(value, array({quantiles}), {SKETCH_ACCURACY}) FILTER (WHERE side = 'reference')"
    # Safe to broadcast: one row of nine bin edges per monitored column, regardless of network size.
    edges = F.broadcast(aggregate(values, ["column_name"], edges=deciles))
    edge_columns = {f"edge_{i}": f"edges[{i}]" for i in range(PSI_BINS - 1)}
    bins = aggregate(
        derive_columns(values.join(edges, "column_name"), **edge_columns),
        [
            "column_name",
            *edge_columns,
            f"{' + '.join(f'int(value >= {edge})' for edge in edge_columns)} AS bin",
        ],
        current="count(value) FILTER (WHERE side = 'current')",
        reference="count(value) FILTER (WHERE side = 'reference')",
    )
    term = psi_term(
        *(
            f"try_divide({side}, sum({side}) OVER (PARTITION BY column_name))"
            for side in SIDES
        )
    )
    has_min_values = f"least(sum(current), sum(reference)) >= {limits.min_values}"
    return aggregate(
        derive_columns(bins, term=term),
        ["column_name"],
        n_current="sum(current)",
        n_reference="sum(reference)",
        edges=f"if({has_min_values}, array({', '.join(f'max({edge})' for edge in edge_columns)}), NULL)",
        psi=f"if({has_min_values}, sum(term), NULL)",
    )
