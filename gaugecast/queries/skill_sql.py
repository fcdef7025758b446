"""DuckDB SQL for the forecast skill queries."""

from gaugecast.queries.inputs_sql import (
    CURRENT_READINGS,
    CURRENT_SCORES,
    FINITE_SCORES,
    MAE,
    NSE,
    PI,
    RMSE,
    SCORE_ERRORS,
    STRICT_METRICS,
)

_USABLE_SCORES = f"SELECT * FROM ({CURRENT_SCORES}) WHERE prediction + actual + persistence IS NOT NULL"


def rolling_pi(scores_sql: str, window_rows: int = 90) -> str:
    """Build SQL for the rolling PI over each gauge's trailing ``window_rows`` scores."""
    return f"""
    SELECT gauge_id, obs_date,
        CASE WHEN count(prediction + actual + persistence) OVER recent = {window_rows}
            THEN 1 - sum((prediction - actual) ** 2) OVER recent
                / nullif(sum((actual - persistence) ** 2) OVER recent, 0)
        END AS pi
    FROM ({scores_sql}) WINDOW recent AS (PARTITION BY gauge_id ORDER BY obs_date ROWS {window_rows - 1} PRECEDING)
    """


def _skill_by(keys: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(n_usable, 0) AS n_usable), coalesce(nse > 0 AND pi < 0, false) AS nse_misleads
    FROM (SELECT {keys}, count(*) AS n_scored FROM ({CURRENT_SCORES}) GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT {keys}, count(*) AS n_usable, {NSE} AS nse, {PI} AS pi FROM ({_USABLE_SCORES})
        GROUP BY ALL)
    """


PREDICTION_HISTORY = f"""
SELECT gauge_id, obs_date, score_id, run_id, prediction, actual, persistence, {SCORE_ERRORS} FROM ({CURRENT_SCORES})
"""

RUN_METRICS = f"""
SELECT gauge_id, run_id, count(*) AS n_rows, count(*) - count(prediction) AS n_unusable, {STRICT_METRICS}
FROM (SELECT * FROM ({FINITE_SCORES})
    QUALIFY row_number() OVER (PARTITION BY gauge_id, run_id, obs_date ORDER BY score_id DESC) = 1)
WHERE actual IS NOT NULL AND persistence IS NOT NULL GROUP BY ALL
"""

PERSISTENCE_METRICS = f"""
SELECT gauge_id, count(*) AS n_pairs, {RMSE} AS rmse, {MAE} AS mae, {NSE} AS nse
FROM (SELECT gauge_id, ln(1 + flow_cfs) AS prediction, ln(1 + next_flow) AS actual
    FROM (SELECT *, lead(flow_cfs) OVER (PARTITION BY gauge_id ORDER BY obs_date) AS next_flow
        FROM ({CURRENT_READINGS}))
    WHERE flow_cfs > -1 AND next_flow > -1)
GROUP BY ALL
"""

OVERALL_SKILL = _skill_by("gauge_id")

MONTHLY_SKILL = _skill_by(
    "gauge_id, date_trunc('month', obs_date)::DATE AS month_start"
)

PROVENANCE_SKILL = f"""
SELECT gauge_id, coalesce(regexp_matches(qualifier, 'ESTIMATED|ICE'), false) AS estimated,
    coalesce(approval_status = 'Provisional', false) AS provisional, count(*) AS n_days, {RMSE} AS rmse, {PI} AS pi
FROM ({_USABLE_SCORES}) JOIN ({CURRENT_READINGS}) USING (gauge_id, obs_date) GROUP BY ALL
"""

ROLLING_PI = rolling_pi(CURRENT_SCORES)

FALSE_ALARM_RATES = " UNION ALL ".join(f"""
    SELECT gauge_id, {window_rows} AS window_rows, count(*) AS n_windows, median(pi) AS median_pi, min(pi) AS min_pi,
        quantile_cont(pi, 0.01) AS p01, quantile_cont(pi, 0.05) AS p05, avg((pi < 0)::INT) AS share_below_zero,
        count(*) FILTER (pi < 0 AND previous >= 0) AS episodes_below_zero,
            greatest(-1, least(0, p01)) AS suggested_threshold
    FROM (SELECT *, lag(pi, 1, 0) OVER (PARTITION BY gauge_id ORDER BY obs_date) AS previous
        FROM ({rolling_pi(CURRENT_SCORES, window_rows)}) WHERE pi IS NOT NULL)
    GROUP BY gauge_id
    """ for window_rows in (30, 60, 90))

BREACH_EPISODES = f"""
WITH measured AS (
    SELECT *, max(obs_date) OVER (PARTITION BY gauge_id) AS last_date,
        row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date)
            - row_number() OVER (PARTITION BY gauge_id, pi < 0 ORDER BY obs_date) AS spell
    FROM ({ROLLING_PI}) WHERE pi IS NOT NULL
)
SELECT gauge_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_rows, min(pi) AS worst_pi,
    row_number() OVER (PARTITION BY gauge_id ORDER BY count(*) DESC, min(obs_date)) = 1 AS is_longest,
    bool_or(obs_date = last_date) AS ongoing
FROM measured WHERE pi < 0 GROUP BY gauge_id, spell
"""
