"""DuckDB statements for forecast queries using each gauge's champion model."""

from gaugecast.queries.features_sql import (
    ALL_FEATURE_ROWS,
    FEATURE_MATRIX,
    PREDICTORS,
    all_feature_rows,
)
from gaugecast.queries.inputs_sql import CHAMPIONS, SCORE_ERRORS, finite
from gaugecast.queries.quality_sql import REQUEST_OBSERVATIONS, REQUEST_VIOLATIONS


def model_outputs(
    features_sql: str, models_sql: str, join_keys: str = "gauge_id"
) -> str:
    """Build a query that left joins feature rows to models and adds ``prediction``, null if non-finite."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({features_sql})),
    models AS MATERIALIZED ({models_sql}),
    cells AS MATERIALIZED (
        SELECT row_id, unnest({PREDICTORS}) AS name, unnest([{", ".join(PREDICTORS)}]) AS value FROM inputs
    ), nodes AS MATERIALIZED (
        SELECT run_id, tree_no, node, node < len(tree.predictors) AS is_split, tree.predictors[node + 1] AS name,
            tree.thresholds[node + 1] AS threshold, tree.leaves[node - len(tree.predictors) + 1] AS leaf
        FROM (SELECT *, unnest(range(2 * coalesce(len(tree.predictors), 0) + 1)) AS node
            FROM (SELECT run_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models))
    ), walk AS (
        SELECT row_id, run_id, tree_no, node, false AS lost
        FROM inputs JOIN models USING ({join_keys}) JOIN nodes USING (run_id) WHERE node = 0
        UNION ALL
        SELECT row_id, run_id, tree_no, 2 * node + if(value < threshold AND NOT isnan(threshold), 1, 2),
            lost OR (value < threshold) IS NULL
        FROM walk JOIN nodes USING (run_id, tree_no, node) LEFT JOIN cells USING (row_id, name) WHERE is_split
    ), sums AS (
        SELECT row_id, run_id, sum(if(lost OR leaf IS NULL, 'NaN'::DOUBLE, leaf)) AS given
        FROM walk JOIN nodes USING (run_id, tree_no, node) WHERE is_split IS NOT TRUE GROUP BY ALL
    )
    SELECT inputs.*, run_id, model_version, {finite("base_score + coalesce(given, 0)")} AS prediction,
        target_log_flow_next_day AS actual, log_flow_t AS persistence, {finite("exp(prediction) - 1")} AS forecast
    FROM inputs LEFT JOIN models USING ({join_keys}) LEFT JOIN sums USING (row_id, run_id)
    """


def next_day_forecasts(features_sql: str) -> str:
    """Build a query that forecasts next-day flow from each gauge's latest feature row."""
    return f"""
    SELECT gauge_id, obs_date AS as_of_date,
        CASE WHEN len(missing_predictors) > 0 THEN 'incomplete_history' WHEN run_id IS NULL THEN 'no_model'
            WHEN forecast IS NULL THEN 'nonfinite' ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'ok' THEN forecast END AS predicted_flow_cfs, run_id, missing_predictors
    FROM ({model_outputs(f"SELECT * FROM ({features_sql}) WHERE next_date IS NULL", CHAMPIONS)})
    """


def champion_scores(features_sql: str) -> str:
    """Build a query that scores feature rows with each gauge's champion model, excluding gauges without one."""
    return f"""
    SELECT gauge_id, obs_date, run_id, prediction, actual, persistence, {SCORE_ERRORS}
    FROM ({model_outputs(features_sql, CHAMPIONS)}) WHERE run_id IS NOT NULL
    """


NEXT_DAY_FORECASTS = next_day_forecasts(ALL_FEATURE_ROWS)

SPAN_SCORES = champion_scores(
    f"SELECT * FROM ({FEATURE_MATRIX}) WHERE obs_date BETWEEN '2026-01-01' AND '2026-06-30'"
)

_FEATURES_WITH_SERVED_VERSION = f"""
SELECT * FROM ({FEATURE_MATRIX}) JOIN champion_moves USING (gauge_id)
WHERE epoch_us(moved_at) <= epoch_us(obs_date + INTERVAL 30 HOUR)
QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY move_id DESC) = 1
"""

SERVED_SCORES = f"""
SELECT gauge_id, obs_date, model_version, run_id, prediction, actual, persistence, {SCORE_ERRORS}
FROM ({model_outputs(_FEATURES_WITH_SERVED_VERSION, "FROM model_versions", "gauge_id, model_version")})
"""

REQUEST_RESPONSES = f"""
WITH requests AS (SELECT DISTINCT request_id, gauge_id FROM forecast_requests), refusals AS (
    SELECT request_id, if(bool_or(problem = 'too_short'), 'too_short', 'invalid') AS refusal
    FROM ({REQUEST_VIOLATIONS}) GROUP BY ALL
), valid AS MATERIALIZED (
    SELECT * REPLACE (try_cast(obs_date AS DATE) AS obs_date)
    FROM ({REQUEST_OBSERVATIONS}) ANTI JOIN refusals USING (request_id)
), last_rows AS (
    SELECT * FROM ({all_feature_rows("FROM valid", "request_id", "obs_date, observation_no")})
    JOIN requests USING (request_id) WHERE next_date IS NULL
)
SELECT request_id, requests.gauge_id,
    coalesce(refusal, CASE WHEN scored.run_id IS NULL THEN 'no_model' WHEN forecast IS NULL THEN 'nonfinite' END, 'ok')
        AS outcome,
    CASE WHEN outcome = 'ok' THEN obs_date END AS as_of_date, round_even(forecast, 1) AS predicted_flow_cfs,
    CASE WHEN outcome = 'ok' THEN scored.run_id END AS run_id
FROM requests LEFT JOIN refusals USING (request_id)
LEFT JOIN ({model_outputs("FROM last_rows", CHAMPIONS)}) scored USING (request_id)
"""
