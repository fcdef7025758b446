"""Lag, rolling, weather and seasonal predictors of next-day flow.

Training, forecasting, serving and streaming all use ``with_predictors``, which keeps the feature definitions
consistent. Offsets count rows, not days, and rely on the quality gate to rule out date gaps.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from gaugecast.functions.dates import in_date_range
from gaugecast.functions.labels import all_matching_labels
from gaugecast.functions.rolling import RollingStatistics
from gaugecast.functions.windows import (
    GAUGE_WINDOW_SPEC,
    OVER_GAUGE_BY_DATE,
    OVER_FULL_HISTORY,
    rolling_count_if,
)
from gaugecast.operators.readings import WEATHER_COLUMNS
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    derive_columns,
    project,
    project_rolling,
    top_n_per_key,
)

# Lags and window lengths, in rows.
LAGS = (1, 2, 3, 7, 14, 30)
WINDOWS = (3, 7, 14, 30)
TEMPERATURE_WINDOWS = (7, 30)
MAX_LOOKBACK = max(LAGS)
HISTORY_ROWS = MAX_LOOKBACK + 1
HIGH_FLOW_QUANTILE = 0.99

TARGET = "target_log_flow_next_day"
PERSISTENCE = "log_flow_t"
LABELS = ("target_flow_next_day", TARGET, "is_high_flow")

_DAYS_PER_WEEK = 7
_TEMP_MEAN = "(tmax_c + tmin_c) / 2"


def _build_predictor_exprs(
    lookback: int, rolling: RollingStatistics
) -> tuple[dict[str, str], list[str]]:
    """Return the predictor expressions and a small set of conditions that together ensure none is null."""
    predictors = {column: column for column in WEATHER_COLUMNS} | {
        "flow_t": "flow_cfs",
        PERSISTENCE: "log1p(flow_cfs)",
    }
    ready_conditions = ["flow_cfs > -1"]
    for lag in (lag for lag in LAGS if lag <= lookback):
        lagged_flow = rolling.lag("flow_cfs", lag)
        predictors |= {
            f"flow_lag_{lag}": lagged_flow,
            f"log_flow_lag_{lag}": f"log1p({lagged_flow})",
        }
        ready_conditions.append(f"{lagged_flow} > -1")

    window_sizes = [size for size in WINDOWS if size <= lookback]
    for size in window_sizes:
        predictors |= {
            f"flow_roll_mean_{size}d": rolling.mean("flow_cfs", size),
            f"flow_roll_std_{size}d": rolling.deviation("flow_cfs", size),
            f"flow_roll_min_{size}d": rolling.extreme("least", "flow_cfs", size),
            f"flow_roll_max_{size}d": rolling.extreme("greatest", "flow_cfs", size),
            f"precip_sum_{size}d": rolling.total("precip_mm", size),
            f"precip_mean_{size}d": rolling.mean("precip_mm", size),
        }
    ready_conditions.append(
        rolling.is_unbroken("flow_cfs + precip_mm", max(window_sizes, default=1))
    )

    window_sizes = [size for size in TEMPERATURE_WINDOWS if size <= lookback]
    predictors |= {"temp_mean_c": _TEMP_MEAN, "temp_range_c": "tmax_c - tmin_c"}
    predictors |= {
        f"temp_mean_roll_{size}d": rolling.mean(_TEMP_MEAN, size)
        for size in window_sizes
    }
    ready_conditions.append(
        rolling.is_unbroken(_TEMP_MEAN, max(window_sizes, default=1))
    )

    angle = "2 * pi() * dayofyear(obs_date) / 365.25D"
    seasonal = {
        "day_of_year_sin": f"sin({angle})",
        "day_of_year_cos": f"cos({angle})",
        "month_no": "month(obs_date)",
    }
    return predictors | seasonal, ready_conditions


def predictor_names(lookback: int = MAX_LOOKBACK) -> list[str]:
    """Return the names of the predictors that look back at most ``lookback`` rows."""
    return list(
        _build_predictor_exprs(
            lookback, RollingStatistics(GAUGE_WINDOW_SPEC, _DAYS_PER_WEEK)
        )[0]
    )


PREDICTORS = tuple(predictor_names())


def predictors_from_schema(schema: StructType) -> list[str]:
    """Return a feature table's predictor names: its numeric columns, excluding keys and labels."""
    excluded = {*GAUGE_DAY_KEYS, *LABELS}
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def with_predictors(
    readings: DataFrame,
    lookback: int = MAX_LOOKBACK,
    series: str = GAUGE_WINDOW_SPEC,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Add the predictors and the next-day target to every reading, null where they cannot be computed.

    ``ready`` is true when no predictor is null; ``complete`` also requires a non-null target. Neither flag depends on
    the rolling statistics themselves, so selecting a few predictors with ``only`` is much cheaper.
    """
    rolling = RollingStatistics(series, _DAYS_PER_WEEK)
    predictors, ready_conditions = _build_predictor_exprs(lookback, rolling)
    input_columns = readings.columns
    next_flow = rolling.lag("flow_cfs", -1)
    new_columns = {
        **{
            name: predictors[name]
            for name in (predictors if only is None else only)
            if name not in input_columns
        },
        "target_flow_next_day": next_flow,
        TARGET: f"log1p({next_flow})",
        "ready": f"({' AND '.join(ready_conditions)}) IS TRUE",
        "complete": f"({' AND '.join(ready_conditions)} AND {next_flow} > -1) IS TRUE",
    }
    return project_rolling(readings, rolling, *input_columns, **new_columns)


def with_complete_flag(readings: DataFrame) -> DataFrame:
    """Add only the ``complete`` flag, which marks the readings included in the feature matrix."""
    return with_predictors(readings, only=()).selectExpr(*readings.columns, "complete")


def select_feature_rows(readings: DataFrame, *predictors: str) -> DataFrame:
    """Return the readings included in the feature matrix, adding the target and only the named predictors."""
    return (
        with_predictors(readings, only=predictors)
        .filter("complete")
        .drop("ready", "complete")
    )


def compute_predictors_where(readings: DataFrame, condition: str) -> DataFrame:
    """Apply ``with_predictors`` to readings matching ``condition``, processing only the rows their windows need."""
    flagged = derive_columns(readings, _wanted=f"({condition}) IS TRUE")
    required_rows = derive_columns(
        flagged, _needed=f"{rolling_count_if('_wanted', 1, MAX_LOOKBACK)} > 0"
    ).filter("_needed")
    return with_predictors(required_rows).filter("_wanted").drop("_wanted", "_needed")


def get_features_in_range(
    readings: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return predictors and target for complete readings in an inclusive date range. Windows can extend beyond it."""
    features = (
        compute_predictors_where(readings, in_date_range("obs_date", start, end))
        if start or end
        else with_predictors(readings)
    )
    return features.filter("complete").selectExpr(*GAUGE_DAY_KEYS, *PREDICTORS, TARGET)


def get_latest_features(
    readings: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the latest row of ``get_features_in_range`` for each gauge."""
    latest_date = f"max(if(complete AND {in_date_range('obs_date', start, end)}, obs_date, NULL)) {OVER_FULL_HISTORY}"
    flagged = derive_columns(
        with_complete_flag(readings), is_last=f"obs_date = {latest_date}"
    ).drop("complete")
    return compute_predictors_where(flagged, "is_last").selectExpr(
        *GAUGE_DAY_KEYS, *PREDICTORS, TARGET
    )


def get_latest_predictors(readings: DataFrame) -> DataFrame:
    """Return each gauge's latest reading with its predictors, as input to the next-day forecast."""
    history = top_n_per_key(
        readings, GAUGE_KEYS, "obs_date DESC", HISTORY_ROWS, rank="_recency"
    )
    return with_predictors(history).filter("_recency = 1").drop("_recency")


def with_high_flow_flag(readings: DataFrame) -> DataFrame:
    """Add ``threshold_cfs``, the gauge's 99th-percentile flow, and ``is_high_flow``.

    The flag uses the full history, including future rows, so it is a label for analysis and must not be a predictor.
    """
    with_threshold = derive_columns(
        readings,
        threshold_cfs=f"percentile(flow_cfs, {HIGH_FLOW_QUANTILE}) {OVER_FULL_HISTORY}",
    )
    return derive_columns(
        with_threshold, is_high_flow="if(flow_cfs >= threshold_cfs, 1, 0)"
    )


def build_feature_matrix(
    readings: DataFrame,
    lookback: int = MAX_LOOKBACK,
    keep: Sequence[str] = (),
    period_expr: str | None = None,
) -> DataFrame:
    """Return the predictors and labels of every complete reading, followed by the columns in ``keep``.

    ``period_expr`` must be a non-null integer expression that is non-decreasing by date. It is returned as ``_period``,
    and each partition is sorted by it. The sort runs on readings, which are far narrower than feature rows.
    """
    flagged = with_high_flow_flag(readings)
    if period_expr:
        window_spec = "PARTITION BY _period, gauge_id ORDER BY obs_date"
        keep = [*keep, "_period"]
        features = with_predictors(
            _replicate_across_periods(flagged, period_expr), lookback, window_spec
        ).filter("_period = _own_period")
    else:
        features = with_predictors(flagged, lookback)
    return features.filter("complete").selectExpr(
        *GAUGE_DAY_KEYS, *predictor_names(lookback), *LABELS, *keep
    )


def _replicate_across_periods(readings: DataFrame, period_expr: str) -> DataFrame:
    """Replicate each reading into every ``_period`` that may need it for a target or a predictor."""
    first_period = f"coalesce(lag(_own_period) {OVER_GAUGE_BY_DATE}, _own_period)"
    last_period = f"coalesce(lead(_own_period, {MAX_LOOKBACK}) {OVER_GAUGE_BY_DATE}, max(_own_period) {OVER_FULL_HISTORY})"
    with_bounds = derive_columns(
        derive_columns(readings, _own_period=period_expr),
        _first=first_period,
        _last=last_period,
    )
    return project(
        with_bounds,
        *readings.columns,
        "_own_period",
        _period="explode(sequence(_first, _last))",
    )


def missing_predictors_expr() -> str:
    """Build a SQL expression that lists the names of a row's null predictors."""
    return all_matching_labels({name: f"{name} IS NULL" for name in PREDICTORS})


def find_incomplete_rows(readings: DataFrame) -> DataFrame:
    """Return the readings excluded from the feature matrix, with the reasons for each exclusion."""
    with_warm_up = derive_columns(
        readings, warm_up=f"row_number() {OVER_GAUGE_BY_DATE} <= {MAX_LOOKBACK}"
    )
    flagged = with_complete_flag(with_warm_up).withColumnRenamed(
        "complete", "in_matrix"
    )
    return project(
        compute_predictors_where(flagged, "NOT in_matrix"),
        *GAUGE_DAY_KEYS,
        missing_predictors=missing_predictors_expr(),
        target_unknown=f"{TARGET} IS NULL",
        warm_up="warm_up",
    )
