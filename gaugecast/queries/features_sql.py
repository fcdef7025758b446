"""DuckDB statements for feature matrix and train/test split queries."""

from gaugecast.queries.inputs_sql import CURRENT_READINGS, log_flow


def _rolling(agg_func: str, expr: str, window_size: int) -> str:
    values = f"list({expr}) OVER (series ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN list_count({values}) = {window_size} THEN list_{agg_func}({values}) END"


def _predictor_exprs() -> dict[str, str]:
    columns = {"precip_mm": "precip_mm", "tmax_c": "tmax_c", "tmin_c": "tmin_c"}
    for lag in (0, 1, 2, 3, 7, 14, 30):
        name = f"flow_lag_{lag}" if lag else "flow_t"
        flow = f"lag(flow_cfs, {lag}) OVER series"
        columns |= {name: flow, f"log_{name}": log_flow(flow)}
    for window_size in (3, 7, 14, 30):
        for name, agg_func in {
            "mean": "avg",
            "std": "stddev_samp",
            "min": "min",
            "max": "max",
        }.items():
            columns[f"flow_roll_{name}_{window_size}d"] = _rolling(
                agg_func, "flow_cfs", window_size
            )
        columns[f"precip_sum_{window_size}d"] = _rolling(
            "sum", "precip_mm", window_size
        )
        columns[f"precip_mean_{window_size}d"] = _rolling(
            "avg", "precip_mm", window_size
        )
    return columns | {
        "temp_mean_c": "(tmax_c + tmin_c) / 2",
        "temp_range_c": "tmax_c - tmin_c",
        "temp_mean_roll_7d": _rolling("avg", "(tmax_c + tmin_c) / 2", 7),
        "temp_mean_roll_30d": _rolling("avg", "(tmax_c + tmin_c) / 2", 30),
        "day_of_year_sin": "sin(2 * pi() * dayofyear(obs_date) / 365.25)",
        "day_of_year_cos": "cos(2 * pi() * dayofyear(obs_date) / 365.25)",
        "month_no": "month(obs_date)::INT",
    }


PREDICTORS = list(_predictor_exprs())
_LABELS = ["target_flow_next_day", "target_log_flow_next_day", "is_high_flow"]


def _names_where(condition: str, columns: list[str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in sorted(columns)
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


def all_feature_rows(
    readings_sql: str, partition_by: str = "gauge_id", order_by: str = "obs_date"
) -> str:
    """Build a query for the predictors and labels of every reading, including incomplete rows."""
    return f"""
    SELECT *, {_names_where("{0} IS NULL", PREDICTORS)} AS missing_predictors FROM (
        SELECT {partition_by}, obs_date, {", ".join(f"{sql} AS {name}" for name, sql in _predictor_exprs().items())},
            lead(flow_cfs) OVER series AS target_flow_next_day,
            {log_flow("target_flow_next_day")} AS target_log_flow_next_day,
            quantile_cont(flow_cfs, 0.99) OVER (PARTITION BY {partition_by}) AS threshold_cfs,
            coalesce(round(flow_cfs, 9) >= round(threshold_cfs, 9), false)::INT AS is_high_flow,
            row_number() OVER series AS place, lead(obs_date) OVER series AS next_date
        FROM ({readings_sql}) WINDOW series AS (PARTITION BY {partition_by} ORDER BY {order_by}))
    """


def feature_matrix(readings_sql: str, predictors: list[str] = PREDICTORS) -> str:
    """Build a query for feature rows with no nulls in the given predictors or the labels."""
    query = f"SELECT gauge_id, obs_date, {', '.join(predictors + _LABELS)} FROM ({all_feature_rows(readings_sql)})"
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


ALL_FEATURE_ROWS = all_feature_rows(CURRENT_READINGS)

FEATURE_MATRIX = feature_matrix(CURRENT_READINGS)

SEVEN_DAY_FEATURES = feature_matrix(
    CURRENT_READINGS,
    [name for name in PREDICTORS if "14" not in name and "30" not in name],
)

INCOMPLETE_ROWS = f"""
SELECT gauge_id, obs_date, missing_predictors, target_log_flow_next_day IS NULL AS target_unknown,
    place <= 30 AS warm_up
FROM ({ALL_FEATURE_ROWS}) WHERE len(missing_predictors) > 0 OR target_unknown
"""

MATRIX_CHANGES = f"""
WITH new AS ({FEATURE_MATRIX}), old AS (
    WITH daily_readings AS (SELECT * FROM main.daily_readings WHERE loaded_at < TIMESTAMPTZ '2026-08-25 00:00:00+00')
    {FEATURE_MATRIX}
)
SELECT gauge_id, obs_date,
    CASE WHEN old.flow_t IS NULL THEN 'inserted' WHEN new.flow_t IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    {_names_where("abs(new.{0} - old.{0}) > 1e-6", PREDICTORS + _LABELS)} AS changed_columns
FROM old FULL JOIN new USING (gauge_id, obs_date)
WHERE change != 'updated' OR len(changed_columns) > 0
"""

HIGH_FLOW_DAYS = f"""
SELECT gauge_id, obs_date, flow_t, precip_sum_3d, threshold_cfs FROM ({ALL_FEATURE_ROWS})
WHERE len(missing_predictors) = 0 AND target_log_flow_next_day IS NOT NULL AND is_high_flow = 1
"""

SPLIT_FEATURES = f"""
SELECT *, row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date)::INT AS row_no,
    row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date DESC) AS recency,
    greatest(1, least(365, count(*) OVER (PARTITION BY gauge_id) - 1)) AS n_test,
    CASE WHEN recency <= n_test THEN 'test' WHEN recency <= n_test + 31 THEN 'purge' ELSE 'train' END AS split_name
FROM ({FEATURE_MATRIX})
"""

CHRONOLOGICAL_SPLIT = (
    f"SELECT gauge_id, obs_date, row_no, split_name FROM ({SPLIT_FEATURES})"
)

EXPANDING_FOLDS = f"""
WITH train AS (
    SELECT *, count(*) OVER (PARTITION BY gauge_id) AS n FROM ({CHRONOLOGICAL_SPLIT}) WHERE split_name = 'train'
), roles AS (
    SELECT *, row_no <= n - (6 - fold) * (n // 6) AS fits FROM train, range(1, 6) folds(fold)
    WHERE n >= 6 AND row_no <= n - (5 - fold) * (n // 6)
)
SELECT gauge_id, fold::INT AS fold, count(*) FILTER (fits) AS n_fit, count(*) FILTER (NOT fits) AS n_valid,
    min(obs_date) FILTER (fits) AS fit_start, max(obs_date) FILTER (fits) AS fit_end,
    min(obs_date) FILTER (NOT fits) AS valid_start, max(obs_date) FILTER (NOT fits) AS valid_end
FROM roles GROUP BY ALL
"""
