"""Sensitivity analysis and threshold calibration for the drift test."""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugecast.config import DEFAULTS, MonitorLimits
from gaugecast.functions.dates import in_date_range
from gaugecast.functions.labels import first_matching_label, explode_rows, text_literal
from gaugecast.functions.numbers import double_literal
from gaugecast.kernels.samples import sample_indices, rank_values, compute_psi
from gaugecast.operators.seasons import (
    IN_WINDOW,
    in_season,
    newest_sides,
    with_newest_window,
)
from gaugecast.operators.stability import (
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
    project,
    repartition_for_compute,
)

# Faults that pass every range check. Each maps the affected columns to a SQL expression for the corrupted value.
SENSOR_FAULTS = {
    "clean": {},
    "tmax_minus_15": {"tmax_c": "value - 15"},
    "precip_times_5": {"precip_mm": "value * 5"},
    "flow_times_10": {"flow_cfs": "value * 10"},
}
WINDOW_WIDTHS = (7, 14, 30, 60, 90)
CALENDAR_BASELINE_DAYS = 180


def evaluate_psi_limits(
    sweep: DataFrame, limits: MonitorLimits = DEFAULTS.monitor
) -> DataFrame:
    """Compare each configured threshold with the maximum PSI across a gauge's normal windows."""
    unpivot_expr = explode_rows(
        *(
            {
                "column_name": f"'{column}'",
                "psi": f"psi_{column}",
                "configured": double_literal(limit),
            }
            for column, limit in limits.psi_limits.items()
        )
    )
    return aggregate(
        sweep.selectExpr("gauge_id", "dataset_drift", unpivot_expr),
        ["gauge_id", "column_name"],
        n_windows="count(*)",
        max_psi="max(psi)",
        psi_limit="max(configured)",
        windows_drifted="count_if(psi >= configured)",
        limit_holds="bool_and(psi < configured)",
        windows_alarming="count_if(dataset_drift)",
    )


def compare_window_widths(
    readings: DataFrame,
    end_date: date,
    widths: Sequence[int] = WINDOW_WIDTHS,
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Compute flow PSI for windows of different widths, all ending on ``end_date``."""
    flows = readings.filter(in_date_range("obs_date", None, end_date)).select(
        *GAUGE_DAY_KEYS, "flow_cfs"
    )
    return project(
        window_psi(flows, ["flow_cfs"], lambda _: [end_date], widths, limits).filter(
            "psi_flow_cfs IS NOT NULL"
        ),
        "gauge_id",
        "width_days",
        **{
            metric: f"{metric}_flow_cfs"
            for metric in ("n_current", "n_reference", "psi")
        },
        drifted=f"psi_flow_cfs >= {double_literal(limits.psi_limits['flow_cfs'])}",
    )


def simulate_sensor_faults(
    readings: DataFrame,
    faults: Mapping[str, Mapping[str, str]] = SENSOR_FAULTS,
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Inject each sensor fault into each gauge's latest window and run the drift test."""

    def build_fault_expr(column_exprs: Mapping[str, str]) -> str:
        result = "current"
        for column, expr in column_exprs.items():
            result = f"if(column_name = '{column}', transform(current, value -> {expr}), {result})"
        return result

    values = collect_side_values(
        newest_sides(readings, limits), GAUGE_KEYS, list(limits.psi_limits)
    )
    scenarios = explode_rows(
        *(
            {"scenario": text_literal(name), "current": build_fault_expr(faults[name])}
            for name in faults
        )
    )
    values = values.selectExpr("gauge_id", scenarios, "column_name", "reference")
    psi = with_psi(values, limits.min_values)
    return with_drift_verdicts(psi, ["gauge_id", "scenario"], limits).drop(
        "n_current", "n_reference", "psi_limit"
    )


def compare_drift_baselines(
    readings: DataFrame, limits: MonitorLimits = DEFAULTS.monitor
) -> DataFrame:
    """Compare each gauge's latest window with three baselines: the same season, the preceding months and all history."""
    baselines = {
        "seasonal": in_season(limits),
        "calendar": f"datediff(window_start, obs_date) < {CALENDAR_BASELINE_DAYS}",
        "unlimited": "true",
    }
    baseline_rows = (
        {
            "baseline": f"'{name}'",
            "side": first_matching_label(
                {"current": IN_WINDOW, "reference": predicate}
            ),
        }
        for name, predicate in baselines.items()
    )
    sides = with_newest_window(readings, limits.drift_window_days).selectExpr(
        "*", explode_rows(*baseline_rows)
    )
    psi = monitored_columns_psi(
        sides.filter("side IS NOT NULL"), ["gauge_id", "baseline"], limits
    )
    psi_columns = {
        f"psi_{column}": f"max(psi) FILTER (WHERE column_name = '{column}')"
        for column in limits.psi_limits
    }
    pivoted = aggregate(
        psi, ["gauge_id", "baseline"], n_reference="max(reference_rows)", **psi_columns
    )
    return with_drift_share(pivoted, limits).drop("dataset_drift")


def estimate_false_alarm_rates(
    readings: DataFrame,
    sample_sizes: Sequence[int] = (30, 90, 180),
    draws: int = 400,
    seed: int = 42,
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Estimate the standard PSI threshold's false positive rate from pairs of random samples of one gauge's flows."""

    def simulate_gauge(history: pa.Table) -> pa.Table:
        gauge_id = history["gauge_id"][0].as_py()
        n_values = len(history)
        levels, ranks = rank_values(np.sort(history["flow_cfs"].to_numpy()))
        sizes = [size for size in sample_sizes if size <= n_values]
        rng = np.random.default_rng([seed, gauge_id % 2**64])
        # Sample once at the largest size: any prefix of a randomly ordered sample is itself a random sample.
        first, second = np.split(
            ranks[sample_indices(rng, n_values, max(sizes, default=0), 2 * draws)], 2
        )
        psi = [
            compute_psi(levels, np.sort(first[:, :size]), np.sort(second[:, :size])).psi
            for size in sizes
        ]
        return pa.table(
            {
                "gauge_id": np.full(len(sizes), gauge_id, np.int64),
                "sample_size": np.array(sizes, np.int32),
                "n_values": np.full(len(sizes), n_values, np.int64),
                "draws": np.full(len(sizes), draws, np.int32),
                "false_alarm_share": np.array(
                    [np.mean(values > limits.textbook_psi_limit) for values in psi],
                    float,
                ),
            }
        )

    flows = repartition_for_compute(
        readings.filter("flow_cfs IS NOT NULL").select("gauge_id", "flow_cfs"),
        GAUGE_KEYS,
    )
    schema = "gauge_id BIGINT, sample_size INT, n_values BIGINT, draws INT, false_alarm_share DOUBLE"
    return flows.groupBy("gauge_id").applyInArrow(simulate_gauge, schema)
