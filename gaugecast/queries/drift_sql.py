"""DuckDB reference SQL for the distribution drift queries. ``label`` identifies each comparison within a gauge."""

from gaugecast.queries.inputs_sql import (
    CURRENT_READINGS,
    CURRENT_SCORES,
    MAE,
    MEASURES,
    NSE,
    RMSE,
)

_PSI_LIMIT = "CASE column_name WHEN 'flow_cfs' THEN 2.5 WHEN 'precip_mm' THEN 0.5 WHEN 'tmax_c' THEN 0.6 ELSE 1 END::DOUBLE"
_SETTLED_SCORES = f"SELECT *, actual AS target FROM ({CURRENT_SCORES}) WHERE prediction + actual IS NOT NULL"
_PSI_COLUMNS = ", ".join(
    f"max(psi) FILTER (column_name = '{column}') AS psi_{column}" for column in MEASURES
)

LATEST_WINDOW = "SELECT gauge_id, max(obs_date) AS label, label AS last_day, 90 AS width FROM days GROUP BY gauge_id"


def seasonal_sides(daily_sql: str, windows_sql: str = LATEST_WINDOW) -> str:
    """Build SQL for the current and reference rows of windows defined by gauge, ``label``, ``last_day`` and ``width``."""
    return f"""
    WITH days AS MATERIALIZED ({daily_sql}), current AS MATERIALIZED (
        SELECT label, days.*
        FROM (SELECT gauge_id, label, last_day - unnest(range(width))::INT AS obs_date FROM ({windows_sql}))
        JOIN days USING (gauge_id, obs_date)
    ), spans AS (
        SELECT gauge_id, label, min(obs_date) AS lo, max(obs_date) AS hi FROM current GROUP BY ALL
    ), seasons AS (
        SELECT DISTINCT lo, hi, (dayofyear(day) - 1 + unnest(range(-7, 8)) + 365) % 365 + 1 AS day_of_year
        FROM (SELECT lo, hi, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day
            FROM (SELECT DISTINCT lo, hi FROM spans))
    )
    SELECT 'current' AS side, * FROM current
    UNION ALL
    SELECT 'reference', label, days.*
    FROM spans JOIN seasons USING (lo, hi) JOIN days
        ON days.gauge_id = spans.gauge_id AND dayofyear(obs_date) = day_of_year
    WHERE obs_date < lo AND obs_date >= lo - INTERVAL 10 YEAR
    """


def drift_metrics(
    samples_sql: str, columns: tuple[str, ...] = MEASURES, min_current: int = 30
) -> str:
    """Build SQL that computes PSI and drift flags per gauge, ``label`` and column."""
    return f"""
    WITH cells AS MATERIALIZED (
        SELECT gauge_id, label, side, column_name, value
        FROM ({samples_sql}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(columns)}))
    ), sizes AS MATERIALIZED (
        SELECT gauge_id, label, column_name, count(value) FILTER (side = 'current') AS n_current,
            count(value) FILTER (side = 'reference') AS n_reference,
                count(*) FILTER (side = 'reference') AS reference_rows,
            list_sort(list_distinct(list_transform(
                quantile_cont(value, {[k / 10 for k in range(11)]}) FILTER (side = 'reference'),
                lambda edge: round(edge, 9)))) AS edges
        FROM cells GROUP BY gauge_id, label, column_name
    ), shares AS (
        SELECT gauge_id, label, column_name,
            greatest(count(*) FILTER (side = 'current') / max(n_current), 1e-6) AS c,
            greatest(count(*) FILTER (side = 'reference') / max(n_reference), 1e-6) AS r
        FROM (SELECT *, len(list_filter(edges[2:-2], lambda edge: edge <= round(value, 9))) AS bin
            FROM cells JOIN sizes USING (gauge_id, label, column_name)
            WHERE value IS NOT NULL AND n_current >= {min_current} AND n_reference >= 30)
        GROUP BY gauge_id, label, column_name, bin
    ), judged AS (
        SELECT * EXCLUDE (edges), {_PSI_LIMIT} AS psi_limit, psi >= psi_limit AS drifted
        FROM sizes LEFT JOIN (SELECT gauge_id, label, column_name, sum((c - r) * ln(c / r)) AS psi FROM shares
            GROUP BY ALL)
            USING (gauge_id, label, column_name)
    )
    SELECT *, CASE WHEN count(psi) OVER together = 4 THEN avg(drifted::INT) OVER together END AS drift_share,
        drift_share >= 0.25 AS dataset_drift
    FROM judged WINDOW together AS (PARTITION BY gauge_id, label)
    """


def _drift_by_window(windows_sql: str, label_alias: str) -> str:
    return f"""
    SELECT gauge_id, label AS {label_alias}, {_PSI_COLUMNS}, drift_share, dataset_drift
    FROM ({drift_metrics(seasonal_sides(CURRENT_READINGS, windows_sql))}) WHERE drift_share IS NOT NULL GROUP BY ALL
    """


_LATEST_SIDES = seasonal_sides(CURRENT_READINGS)

SEASONAL_SIDES = (
    f"SELECT gauge_id, obs_date, side, {', '.join(MEASURES)} FROM ({_LATEST_SIDES})"
)

INPUT_DRIFT = (
    f"SELECT * EXCLUDE (label, reference_rows) FROM ({drift_metrics(_LATEST_SIDES)})"
)

OUTPUT_DRIFT = f"""
SELECT gauge_id, column_name, label AS as_of, n_current, n_reference, psi, psi >= 0.2 AS drifted
FROM ({drift_metrics(seasonal_sides(_SETTLED_SCORES), ("target", "prediction"))})
"""

ERROR_SHIFT = f"""
SELECT gauge_id, side, count(*) AS n_rows, avg(prediction - actual) AS mean_error, {MAE} AS mae, {RMSE} AS rmse,
    {NSE} AS r2
FROM ({seasonal_sides(_SETTLED_SCORES)}) GROUP BY gauge_id, side HAVING count(*) >= 30
QUALIFY count(*) OVER (PARTITION BY gauge_id) = 2
"""

_WIDENING_WINDOWS = """
SELECT DISTINCT gauge_id, width AS label, DATE '2026-07-04' AS last_day, width
FROM (SELECT gauge_id, unnest([7, 14, 30, 60, 90]) AS width FROM days)
"""

FLOW_DRIFT_BY_WIDTH = f"""
SELECT gauge_id, label AS width_days, n_current, n_reference, psi, drifted
FROM ({drift_metrics(seasonal_sides(CURRENT_READINGS, _WIDENING_WINDOWS), ("flow_cfs",), 1)}) WHERE psi IS NOT NULL
"""

HALF_YEARLY_DRIFT = _drift_by_window(
    """
    SELECT DISTINCT gauge_id, label, label AS last_day, 90 AS width FROM (
        SELECT gauge_id, unnest(generate_series(DATE '2019-06-01', DATE '2026-06-01', INTERVAL 6 MONTH))::DATE AS label
        FROM days)
    """,
    "window_end",
)

DAILY_DRIFT = _drift_by_window(
    "SELECT gauge_id, obs_date AS label, obs_date AS last_day, 90 AS width FROM days",
    "as_of",
)

LIMIT_CALIBRATION = f"""
SELECT gauge_id, column_name, count(*) AS n_windows, max(psi) AS max_psi, {_PSI_LIMIT} AS psi_limit,
    count(*) FILTER (psi >= {_PSI_LIMIT}) AS windows_drifted, windows_drifted = 0 AS limit_holds,
    count(*) FILTER (dataset_drift) AS windows_alarming
FROM ({HALF_YEARLY_DRIFT})
UNPIVOT (psi FOR column_name IN ({", ".join(f"psi_{column} AS {column}" for column in MEASURES)}))
GROUP BY gauge_id, column_name
"""

_FAULT_INJECTED_SIDES = f"""
SELECT gauge_id, scenario AS label, side, tmin_c,
    if(side = 'current' AND scenario = 'tmax_minus_15', tmax_c - 15, tmax_c) AS tmax_c,
    if(side = 'current' AND scenario = 'precip_times_5', precip_mm * 5, precip_mm) AS precip_mm,
    if(side = 'current' AND scenario = 'flow_times_10', flow_cfs * 10, flow_cfs) AS flow_cfs
FROM (SELECT *, unnest(['clean', 'tmax_minus_15', 'precip_times_5', 'flow_times_10']) AS scenario
    FROM ({_LATEST_SIDES}))
"""

DRIFT_UNDER_FAULTS = f"""
SELECT gauge_id, label AS scenario, column_name, psi, drifted, drift_share, dataset_drift
FROM ({drift_metrics(_FAULT_INJECTED_SIDES)})
"""

_BASELINE_SIDES = f"""
WITH seasonal AS ({SEASONAL_SIDES}), earlier AS (
    SELECT *, 'reference' AS side FROM ({CURRENT_READINGS})
    JOIN (SELECT gauge_id, min(obs_date) AS lo FROM seasonal WHERE side = 'current' GROUP BY ALL) USING (gauge_id)
    WHERE obs_date < lo
)
SELECT *, 'seasonal' AS label FROM seasonal
UNION ALL BY NAME SELECT *, unnest(['calendar', 'unlimited']) AS label FROM seasonal WHERE side = 'current'
UNION ALL BY NAME SELECT *, 'calendar' AS label FROM earlier WHERE obs_date > lo - 180
UNION ALL BY NAME SELECT *, 'unlimited' AS label FROM earlier
"""

DRIFT_BY_BASELINE = f"""
SELECT gauge_id, label AS baseline, reference_rows AS n_reference, {_PSI_COLUMNS}, drift_share
FROM ({drift_metrics(_BASELINE_SIDES)}) GROUP BY gauge_id, label, reference_rows, drift_share
"""
