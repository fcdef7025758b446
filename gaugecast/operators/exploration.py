"""Summary tables for exploratory analysis of a gauge network."""

from datetime import date

from pyspark.sql import DataFrame

from gaugecast.functions.dates import in_date_range
from gaugecast.functions.labels import explode_rows
from gaugecast.functions.numbers import double_literal, equal_width_bin, round9
from gaugecast.functions.windows import OVER_GAUGE_BY_DATE, OVER_FULL_HISTORY
from gaugecast.operators.features import PERSISTENCE, TARGET
from gaugecast.operators.readings import (
    IS_ESTIMATED,
    IS_PROVISIONAL,
    MEASURES,
    get_current_readings,
)
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    project,
)

FLOW_DRIVERS = (
    "log_flow_t",
    "flow_t",
    "precip_sum_7d",
    "precip_sum_3d",
    "precip_mm",
    "tmax_c",
    "tmin_c",
)
RESPONSE_OFFSETS = range(-2, 8)
NETWORK_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_MONTH = "month(obs_date) AS month_no"
_QUARTILES = "array(0.25D, 0.5D, 0.75D)"
_OVER_GAUGE = "OVER (PARTITION BY gauge_id)"


def summarize_gauges(loads: DataFrame) -> DataFrame:
    """Summarize each gauge's date range, null counts, flow statistics and provisional readings."""
    return aggregate(
        get_current_readings(
            derive_columns(loads, provisional=IS_PROVISIONAL), "provisional"
        ),
        GAUGE_KEYS,
        n_rows="count(*)",
        first_date="min(obs_date)",
        last_date="max(obs_date)",
        null_flow="count_if(flow_cfs IS NULL)",
        null_precip="count_if(precip_mm IS NULL)",
        min_flow="min(flow_cfs)",
        median_flow="median(flow_cfs)",
        mean_flow="avg(flow_cfs)",
        max_flow="max(flow_cfs)",
        provisional_rows="count_if(provisional)",
        provisional_from="min(obs_date) FILTER (WHERE provisional)",
        provisional_to="max(obs_date) FILTER (WHERE provisional)",
    )


def count_labels(loads: DataFrame) -> DataFrame:
    """Count days per gauge by approval status and by qualifier, treating null as a separate label."""
    columns = ("approval_status", "qualifier")
    unpivot_expr = explode_rows(
        *({"column_name": f"'{column}'", "label": column} for column in columns)
    )
    labels = get_current_readings(loads, *columns).selectExpr("gauge_id", unpivot_expr)
    return aggregate(labels, ["gauge_id", "column_name", "label"], n_days="count(*)")


def monthly_estimated_fraction(loads: DataFrame) -> DataFrame:
    """Compute the fraction of days with estimated or ice-affected flow per gauge and calendar month."""
    return aggregate(
        get_current_readings(
            derive_columns(loads, estimated=IS_ESTIMATED), "estimated"
        ),
        ["gauge_id", _MONTH],
        n_days="count(*)",
        estimated_days="count_if(estimated)",
        estimated_share="count_if(estimated) / count(*)",
    )


def monthly_boxplot_stats(readings: DataFrame) -> DataFrame:
    """Compute box-plot statistics of flow per gauge and calendar month, with whiskers within 1.5 IQR."""
    flows = readings.filter("flow_cfs IS NOT NULL").selectExpr(
        "gauge_id", _MONTH, "flow_cfs"
    )
    flows = derive_columns(
        flows,
        quartiles=f"percentile(flow_cfs, {_QUARTILES}) OVER (PARTITION BY gauge_id, month_no)",
    )
    flows = derive_columns(
        flows, low="quartiles[0]", middle="quartiles[1]", high="quartiles[2]"
    )
    flows = derive_columns(
        flows,
        too_low=f"flow_cfs < {round9('low - 1.5D * (high - low)')}",
        too_high=f"flow_cfs > {round9('high + 1.5D * (high - low)')}",
    )
    return aggregate(
        flows,
        ["gauge_id", "month_no"],
        n_days="count(*)",
        q1="max(low)",
        median_flow="max(middle)",
        q3="max(high)",
        whisker_low="min(least(if(too_low, NULL, flow_cfs), low))",
        whisker_high="max(greatest(if(too_high, NULL, flow_cfs), high))",
        n_outliers="count_if(too_low OR too_high)",
    )


def _with_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """Add per-gauge ``<column>_low`` and ``<column>_high`` bounds. A constant column gets a range of width one."""
    bounds = {}
    for column in columns:
        low = f"min({column}) {_OVER_GAUGE}"
        high = f"max({column}) {_OVER_GAUGE}"
        margin = f"if({low} = {high}, 0.5D, 0D)"
        bounds |= {
            f"{column}_low": f"{low} - {margin}",
            f"{column}_high": f"{high} + {margin}",
        }
    return derive_columns(df, **bounds)


def _bin_expr(column: str, bins: int) -> str:
    return f"if({column} IS NULL, NULL, {equal_width_bin(column, f'{column}_low', f'{column}_high', bins)})"


def flow_bins(readings: DataFrame, bins: int = 60) -> DataFrame:
    """Compute equal-width histograms of each gauge's flow on linear and log scales."""
    scales = {"plain": "flow_cfs", "log": "log_flow"}
    flows = _with_ranges(
        project(readings, "gauge_id", "flow_cfs", log_flow="log1p(flow_cfs)"),
        *scales.values(),
    )
    scale_rows = (
        {
            "flow_scale": f"'{scale}'",
            "bin_no": _bin_expr(column, bins),
            "low": f"{column}_low",
            "high": f"{column}_high",
        }
        for scale, column in scales.items()
    )
    return aggregate(
        flows.selectExpr("gauge_id", explode_rows(*scale_rows)).filter(
            "bin_no IS NOT NULL"
        ),
        ["gauge_id", "flow_scale", "bin_no"],
        bin_low=f"max(low) + bin_no * max(high - low) / {bins}",
        bin_high=f"max(low) + (bin_no + 1) * max(high - low) / {bins}",
        n_days="count(*)",
    )


def rank_flow_drivers(features: DataFrame) -> DataFrame:
    """Rank the main flow drivers per gauge by absolute correlation with next-day log flow."""

    def is_non_constant(column: str) -> str:
        return f"{round9(f'min({column})')} < {round9(f'max({column})')}"

    def abs_corr_expr(column: str) -> str:
        pearson = f"try_divide(covar_pop({column}, {TARGET}), stddev_pop({column}) * stddev_pop({TARGET}))"
        return f"if({is_non_constant(column)} AND {is_non_constant(TARGET)}, least(abs({pearson}), 1D), NULL)"

    wide = aggregate(
        features,
        GAUGE_KEYS,
        n_rows="count(*)",
        **{f"r_{column}": abs_corr_expr(column) for column in FLOW_DRIVERS},
    )
    driver_rows = (
        {"driver": f"'{name}'", "n_rows": "n_rows", "abs_correlation": f"r_{name}"}
        for name in FLOW_DRIVERS
    )
    order_by = f"{round9('abs_correlation')} DESC NULLS LAST, driver"
    return derive_columns(
        wide.selectExpr("gauge_id", explode_rows(*driver_rows)),
        driver_rank=f"row_number() OVER (PARTITION BY gauge_id ORDER BY {order_by})",
    )


def flow_lag_histogram(features: DataFrame, bins: int = 55) -> DataFrame:
    """Compute a 2D histogram of current-day against next-day log flow for each gauge."""
    bin_exprs = [
        f"{_bin_expr(PERSISTENCE, bins)} AS today_bin",
        f"{_bin_expr(TARGET, bins)} AS tomorrow_bin",
    ]
    return aggregate(
        _with_ranges(features, PERSISTENCE, TARGET),
        ["gauge_id", *bin_exprs],
        n_days="count(*)",
    )


def rain_response(readings: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Compute flow quartiles around each gauge's heaviest rain days, as a ratio to the flow the day before the rain."""
    offset_columns = {offset: f"flow_{i}" for i, offset in enumerate(RESPONSE_OFFSETS)}
    days = derive_columns(
        readings.filter("flow_cfs IS NOT NULL AND precip_mm IS NOT NULL"),
        heavy_rain=f"percentile(precip_mm, {double_literal(quantile)}) {OVER_FULL_HISTORY}",
        place=f"row_number() {OVER_GAUGE_BY_DATE} - 1",
        n_rows=f"count(*) {OVER_FULL_HISTORY}",
        **{
            name: f"lead(flow_cfs, {offset}) {OVER_GAUGE_BY_DATE}"
            for offset, name in offset_columns.items()
        },
    )
    window_in_bounds = f"place > {-RESPONSE_OFFSETS.start} AND place < n_rows - {RESPONSE_OFFSETS.stop}"
    events = days.filter(
        f"precip_mm > {round9('heavy_rain')} AND {window_in_bounds} AND {offset_columns[-1]} > 0"
    )
    offset_rows = (
        {"row_offset": f"{offset}", "ratio": f"{name} / {offset_columns[-1]}"}
        for offset, name in offset_columns.items()
    )
    return aggregate(
        events.selectExpr("gauge_id", explode_rows(*offset_rows)),
        ["gauge_id", "row_offset"],
        n_events="count(*)",
        **{
            f"ratio_{name}": f"percentile(ratio, {_QUARTILES})[{i}]"
            for i, name in enumerate(("q1", "median", "q3"))
        },
    )


def _build_hydrograph(readings: DataFrame, condition: str) -> DataFrame:
    median = f"median(flow_cfs) {_OVER_GAUGE}"
    days = project(
        readings,
        *GAUGE_DAY_KEYS,
        "flow_cfs",
        "precip_mm",
        record_median_cfs=median,
        shown=condition,
    )
    return days.filter("shown").drop("shown")


def latest_hydrograph(readings: DataFrame, days: int = 730) -> DataFrame:
    """Return readings within ``days`` days of each gauge's latest date, with its full-history median flow."""
    return _build_hydrograph(
        readings, f"datediff(max(obs_date) {_OVER_GAUGE}, obs_date) <= {days}"
    )


def date_range_hydrograph(
    readings: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return readings in a date range, such as the weeks around a flood, with each gauge's full-history median flow."""
    return _build_hydrograph(readings, in_date_range("obs_date", start, end))


def network_quantiles(readings: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate each measure's quantiles per calendar month over all gauges, with rank error up to ``1 / accuracy``.

    Group sizes grow with the network, so each task builds small quantile sketches and only those are shuffled.
    """
    probabilities = (
        f"array({', '.join(map(double_literal, NETWORK_QUANTILES.values()))})"
    )
    wide = aggregate(
        readings,
        [_MONTH],
        **{f"n_{column}": f"count({column})" for column in MEASURES},
        **{
            f"q_{column}": f"percentile_approx({column}, {probabilities}, {accuracy})"
            for column in MEASURES
        },
    )
    measure_rows = (
        {
            "column_name": f"'{column}'",
            "month_no": "month_no",
            "n_values": f"n_{column}",
        }
        | {name: f"q_{column}[{i}]" for i, name in enumerate(NETWORK_QUANTILES)}
        for column in MEASURES
    )
    return wide.selectExpr(explode_rows(*measure_rows)).filter("n_values > 0")
