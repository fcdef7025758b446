"""Shared DuckDB views, metrics and expression builders."""


def finite(column: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def log_flow(flow: str) -> str:
    """Build an expression for ln(1 + flow), yielding null where it is undefined."""
    return f"CASE WHEN {flow} > -1 THEN ln(1 + {flow}) END"


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def age_in_days(start_time: str, end_time: str) -> str:
    """Build an expression for elapsed days, rounded to two decimals using half-even rounding."""
    return (
        f"round_even((epoch_us({end_time}) - epoch_us({start_time})) / 864e6, 0) / 100"
    )


MEASURES = ("flow_cfs", "precip_mm", "tmax_c", "tmin_c")

LATEST_DELIVERIES = f"""
SELECT * REPLACE ({", ".join(f"{nan_to_null(column)} AS {column}" for column in MEASURES)})
FROM daily_readings
QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY reading_id DESC) = 1
"""

FINITE_MEASURES = (
    f"* REPLACE ({', '.join(f'{finite(column)} AS {column}' for column in MEASURES)})"
)

CURRENT_READINGS = f"SELECT {FINITE_MEASURES} FROM ({LATEST_DELIVERIES})"

FINITE_SCORES = f"""
SELECT DISTINCT * REPLACE (
    {finite("prediction")} AS prediction, {finite("actual")} AS actual, {finite("persistence")} AS persistence)
FROM prediction_log
"""

CURRENT_SCORES = f"""
SELECT * FROM ({FINITE_SCORES})
QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY score_id DESC) = 1
"""

SERVING_VERSIONS = "SELECT gauge_id, arg_max(model_version, move_id) AS model_version FROM champion_moves GROUP BY ALL"

CHAMPIONS = f"SELECT * FROM model_versions JOIN ({SERVING_VERSIONS}) USING (gauge_id, model_version)"

SCORE_ERRORS = """
prediction - actual AS error, (prediction - actual) ** 2 AS se_model, (actual - persistence) ** 2 AS se_persistence
"""
RMSE = "sqrt(avg((prediction - actual) ** 2))"
MAE = "avg(abs(prediction - actual))"
NSE = "CASE WHEN min(actual) < max(actual) THEN 1 - sum((prediction - actual) ** 2) / regr_sxx(actual, actual) END"
PI = "1 - sum((prediction - actual) ** 2) / nullif(sum((actual - persistence) ** 2), 0)"
STRICT_METRICS = ", ".join(
    f"CASE WHEN bool_and(prediction IS NOT NULL) THEN {metric} END AS {name}"
    for name, metric in {"rmse": RMSE, "mae": MAE, "nse": NSE, "pi": PI}.items()
)


def override_tables(statement: str, **tables: str) -> str:
    """Wrap a statement in CTEs that shadow input tables. The originals remain available as ``main.<name>``."""
    return f"WITH {', '.join(f'{name} AS MATERIALIZED ({sql})' for name, sql in tables.items())} FROM ({statement})"
