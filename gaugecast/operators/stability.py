"""Drift detection using the population stability index (PSI) of a current sample against a reference sample."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from gaugecast.config import MonitorLimits
from gaugecast.functions.labels import explode_rows
from gaugecast.functions.numbers import double_literal, round9, sorted_quantile
from gaugecast.kernels.columns import to_matrix, to_nullable_array
from gaugecast.kernels.samples import MIN_BIN_FRACTION, PSI_BINS
from gaugecast.kernels.seasons import seasonal_psi
from gaugecast.relational import (
    GAUGE_KEYS,
    aggregate,
    derive_columns,
    repartition_for_compute,
)

SIDES = ("current", "reference")


def psi_term(current_share: str, reference_share: str) -> str:
    observed, expected = (
        f"greatest({share}, {double_literal(MIN_BIN_FRACTION)})"
        for share in (current_share, reference_share)
    )
    return f"({observed} - {expected}) * ln({observed} / {expected})"


def collect_side_values(
    samples: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect the non-null ``current`` and ``reference`` values into arrays, per key and column.

    Each array holds one gauge's daily values (about 1,000 for a seasonal reference), so the date range bounds its size.
    """
    collect_exprs = {
        f"{side}_{column}": f"collect_list({column}) FILTER (WHERE side = '{side}')"
        for side in SIDES
        for column in columns
    }
    wide_df = aggregate(
        samples, keys, reference_rows="count_if(side = 'reference')", **collect_exprs
    )
    row_exprs = (
        {"column_name": f"'{column}'"} | {side: f"{side}_{column}" for side in SIDES}
        for column in columns
    )
    return wide_df.selectExpr(*keys, "reference_rows", explode_rows(*row_exprs))


def with_psi(sample_arrays: DataFrame, min_values: int) -> DataFrame:
    """Replace the two sample arrays with their sizes and ``psi``, which is null if either has too few values.

    The bin edges are the reference's distinct inner deciles. A value equal to an edge falls in the upper bin.
    """
    size_exprs = {f"n_{side}": f"bigint(size({side}))" for side in SIDES}
    df = derive_columns(sample_arrays, **size_exprs, reference="sort_array(reference)")
    deciles = f"transform(sequence(0, {PSI_BINS}), k -> {sorted_quantile('reference', 'k', PSI_BINS)})"
    df = derive_columns(df, edges=f"array_distinct({_round_array(deciles)})")
    df = derive_columns(df, cuts="slice(edges, 2, greatest(size(edges) - 2, 0))")
    # Sort the cut points together with the values. Only smaller values and earlier cuts precede a cut's first
    # occurrence, so its position gives the cumulative count.
    df = derive_columns(
        df, **{side: f"sort_array({_round_array(side)} || cuts)" for side in SIDES}
    )
    cumulative_counts = {
        side: f"transform(cuts, (cut, earlier) -> array_position({side}, cut) - 1 - earlier)"
        for side in SIDES
    }
    df = derive_columns(
        df,
        **{
            side: f"array(0L) || {cumulative_counts[side]} || array(size({side}) - size(cuts))"
            for side in SIDES
        },
    )

    bin_term = psi_term(
        *(f"({side}[bin] - {side}[bin - 1]) / n_{side}" for side in SIDES)
    )
    psi_expr = f"aggregate(sequence(1, size(cuts) + 1), 0D, (total, bin) -> total + {bin_term})"
    has_min_values = f"least(n_current, n_reference) >= {max(min_values, 1)}"
    return derive_columns(df, psi=f"if({has_min_values}, {psi_expr}, NULL)").drop(
        *SIDES, "edges", "cuts"
    )


def _round_array(array: str) -> str:
    return f"transform({array}, value -> {round9('value')})"


def monitored_columns_psi(
    samples: DataFrame, keys: Sequence[str], limits: MonitorLimits
) -> DataFrame:
    return with_psi(
        collect_side_values(samples, keys, list(limits.psi_limits)), limits.min_values
    )


def window_psi(
    readings: DataFrame,
    columns: Sequence[str],
    get_window_ends: Callable[[pa.Table], ArrayLike],
    widths: Sequence[int],
    limits: MonitorLimits,
) -> DataFrame:
    """Compute each column's sample sizes and PSI for multiple windows per gauge, each against its seasonal reference.

    References overlap heavily, so they are sliced from the gauge's history in memory rather than exploded into rows.
    ``get_window_ends`` returns the window end dates for a gauge's history. The PSI is null if the reference is too
    small or the window is empty.
    """
    stat_types = {"n_current": "BIGINT", "n_reference": "BIGINT", "psi": "DOUBLE"}

    def compute_gauge_psi(history: pa.Table) -> pa.Table:
        history = history.sort_by("obs_date")
        obs_dates = history["obs_date"].to_numpy()
        window_ends = np.asarray(get_window_ends(history), "datetime64[D]")
        tables = []
        for width in widths:
            keys = {
                "gauge_id": history["gauge_id"][0],
                "width_days": pa.scalar(width, pa.int32()),
            }
            output_columns = {
                name: pa.repeat(key, len(window_ends)) for name, key in keys.items()
            } | {"window_end": window_ends}
            for column, values in zip(columns, to_matrix(history, columns)):
                stats = seasonal_psi(obs_dates, values, window_ends, width, limits)
                output_columns |= {
                    f"{stat}_{column}": to_nullable_array(result)
                    for stat, result in zip(stat_types, stats)
                }
            tables.append(pa.table(output_columns))
        return pa.concat_tables(tables)

    stat_fields = ", ".join(
        f"{stat}_{column} {data_type}"
        for column in columns
        for stat, data_type in stat_types.items()
    )
    schema = f"gauge_id BIGINT, width_days INT, window_end DATE, {stat_fields}"
    return (
        repartition_for_compute(readings, GAUGE_KEYS)
        .groupBy("gauge_id")
        .applyInArrow(compute_gauge_psi, schema)
    )


def with_drift_verdicts(
    psi_df: DataFrame, keys: Sequence[str], limits: MonitorLimits
) -> DataFrame:
    """Flag drift per column using its PSI threshold, and dataset drift per key using the share of drifted columns.

    The share is null if any column's PSI is missing, so that a gap in the data is not mistaken for stability.
    """
    limit_cases = " ".join(
        f"WHEN '{column}' THEN {double_literal(limit)}"
        for column, limit in limits.psi_limits.items()
    )
    n_monitored = len(limits.psi_limits)
    over_keys = f"OVER (PARTITION BY {', '.join(keys)})"
    flagged_df = derive_columns(
        derive_columns(psi_df, psi_limit=f"CASE column_name {limit_cases} END"),
        drifted="psi >= psi_limit",
    )
    share_expr = f"if(count(psi) {over_keys} = {n_monitored}, count_if(drifted) {over_keys} / {n_monitored}, NULL)"
    return derive_columns(
        derive_columns(flagged_df, drift_share=share_expr),
        dataset_drift=f"drift_share >= {double_literal(limits.drift_alarm_share)}",
    )


def with_drift_share(wide_df: DataFrame, limits: MonitorLimits) -> DataFrame:
    """Add ``drift_share`` and ``dataset_drift`` to wide-format rows with one ``psi_<column>`` per monitored column."""
    n_drifted = " + ".join(
        f"int(psi_{column} >= {double_literal(limit)})"
        for column, limit in limits.psi_limits.items()
    )
    share_df = derive_columns(
        wide_df, drift_share=f"({n_drifted}) / {len(limits.psi_limits)}"
    )
    return derive_columns(
        share_df,
        dataset_drift=f"drift_share >= {double_literal(limits.drift_alarm_share)}",
    )
