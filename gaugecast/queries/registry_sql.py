"""DuckDB SQL for the model registry queries."""

from gaugecast.queries.features_sql import SPLIT_FEATURES
from gaugecast.queries.forecast_sql import NEXT_DAY_FORECASTS, model_outputs
from gaugecast.queries.inputs_sql import (
    CHAMPIONS,
    CURRENT_READINGS,
    FINITE_MEASURES,
    SERVING_VERSIONS,
    MEASURES,
    STRICT_METRICS,
    age_in_days,
    finite,
    override_tables,
)

CHAMPION_STATES = f"""
SELECT gauge_id, model_version, run_id,
    {age_in_days("started_at", "TIMESTAMPTZ '2026-09-01 06:00:00+00'")} AS model_age_days,
    CASE WHEN run_id IS NULL THEN 'no_champion' WHEN model_age_days IS NULL THEN 'age_unknown'
        WHEN model_age_days > 30 THEN 'stale' ELSE 'fresh' END AS model_state
FROM (SELECT gauge_id FROM gauges UNION SELECT gauge_id FROM champion_moves)
LEFT JOIN ({CHAMPIONS}) USING (gauge_id) LEFT JOIN (SELECT run_id, started_at FROM training_runs) USING (run_id)
"""

VERSION_HISTORY = f"""
SELECT v.gauge_id, v.model_version, coalesce(v.model_version = m.model_version, false) AS is_champion,
    run_id[:8] AS run_prefix, {finite("test_pi")} AS test_pi, {finite("test_rmse")} AS test_rmse, promoted,
        promotion_reason
FROM model_versions v LEFT JOIN ({SERVING_VERSIONS}) m USING (gauge_id) LEFT JOIN training_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY v.gauge_id ORDER BY v.model_version DESC) <= 10
"""

ROLLBACK_TARGETS = f"""
SELECT v.gauge_id, m.model_version AS from_version,
    max(v.model_version) FILTER (promoted = 'true' AND (v.model_version < m.model_version) IS NOT FALSE) AS to_version,
    to_version IS NOT NULL AS rolled_back, coalesce(to_version, from_version) AS serving_version
FROM model_versions v LEFT JOIN ({SERVING_VERSIONS}) m USING (gauge_id) LEFT JOIN training_runs USING (run_id)
GROUP BY v.gauge_id, m.model_version
"""

HOLDOUT_METRICS = f"""
SELECT gauge_id, model_version, count(*) AS n_test, count(*) - count(prediction) AS nonfinite_predictions,
    {STRICT_METRICS}
FROM ({model_outputs(f"SELECT * FROM ({SPLIT_FEATURES}) WHERE split_name = 'test'", "FROM model_versions")})
WHERE run_id IS NOT NULL GROUP BY gauge_id, model_version
"""

GATE_VERDICTS = f"""
WITH scores AS MATERIALIZED (
    FROM ({HOLDOUT_METRICS}) UNPIVOT INCLUDE NULLS (score FOR metric IN (pi, nse, rmse, mae))
), candidate AS (
    FROM scores QUALIFY model_version = max(model_version) OVER (PARTITION BY gauge_id)
), champion AS (
    FROM scores JOIN ({SERVING_VERSIONS}) USING (gauge_id, model_version)
)
SELECT gauge_id, metric, candidate.model_version AS candidate_version, champion.model_version AS champion_version,
    candidate.score AS candidate_score, champion.score AS champion_score,
    if(metric IN ('pi', 'nse'), candidate_score - champion_score, champion_score - candidate_score) AS margin,
    CASE WHEN candidate_score IS NULL THEN 'candidate_unmeasurable' WHEN champion_version IS NULL THEN 'no_champion'
        WHEN champion_score IS NULL THEN 'champion_unmeasurable' WHEN round(margin, 9) >= 0 THEN 'beats'
        WHEN round(margin, 9) >= -0.02 THEN 'within_tolerance' ELSE 'loses' END AS verdict,
    verdict NOT IN ('candidate_unmeasurable', 'loses') AS promote
FROM candidate LEFT JOIN champion USING (gauge_id, metric) WHERE candidate_version IS DISTINCT FROM champion_version
"""

NON_CHAMPION_SCORES = """
WITH scores AS (
    SELECT score_id, s.gauge_id, run_id, scored_at, arg_max(model_version, move_id) AS model_version
    FROM prediction_log s LEFT JOIN champion_moves m ON m.gauge_id = s.gauge_id AND moved_at <= scored_at GROUP BY ALL
)
SELECT gauge_id, run_id, count(*) AS n_scores, count(*) FILTER (registered_at IS NULL) AS n_stray,
    min(scored_at) FILTER (registered_at IS NULL) AS first_stray_at,
    max(scored_at) FILTER (registered_at IS NULL) AS last_stray_at
FROM scores LEFT JOIN model_versions USING (gauge_id, model_version, run_id) GROUP BY ALL HAVING n_stray > 0
"""

_MOVES_AFTER_PROMOTION = (
    "SELECT gauge_id, serving_version AS model_version, 1 AS move_id FROM outcomes"
)

UNDONE_ROLLBACKS = f"""
WITH named AS (
    SELECT gauge_id, arg_max(model_version, move_id) AS from_version, max(model_version) AS named_version
    FROM champion_moves GROUP BY ALL
), outcomes AS MATERIALIZED (
    SELECT DISTINCT named.*, CASE WHEN run_id IS NULL THEN 'unregistered'
        WHEN named_version = from_version THEN 'already_serving' ELSE 'promoted' END AS outcome,
        if(outcome = 'promoted', named_version, from_version) AS serving_version
    FROM named LEFT JOIN model_versions v ON v.gauge_id = named.gauge_id AND model_version = named_version
)
SELECT outcomes.*, run_id, predicted_flow_cfs
FROM outcomes LEFT JOIN ({override_tables(NEXT_DAY_FORECASTS, champion_moves=_MOVES_AFTER_PROMOTION)}) USING (gauge_id)
"""

_IS_REVISED = " OR ".join(
    f"past.{column} IS DISTINCT FROM today.{column}" for column in MEASURES
)

TRAINING_DATA_LINEAGE = f"""
WITH versions AS (
    SELECT run_id, v.gauge_id, model_version, coalesce(started_at, registered_at) AS snapshot_at
    FROM model_versions v LEFT JOIN training_runs USING (run_id)
), snapshots AS MATERIALIZED (
    SELECT {FINITE_MEASURES} FROM versions JOIN daily_readings USING (gauge_id) WHERE loaded_at <= snapshot_at
    QUALIFY row_number() OVER (PARTITION BY run_id, obs_date ORDER BY reading_id DESC) = 1
), days AS (
    SELECT versions.*, obs_date, past.reading_id IS NOT NULL AS known, past.approval_status, {_IS_REVISED} AS revised,
        max(obs_date) FILTER (known) OVER (PARTITION BY run_id) AS newest
    FROM versions LEFT JOIN ({CURRENT_READINGS}) today USING (gauge_id)
    LEFT JOIN snapshots past USING (run_id, obs_date)
)
SELECT run_id, gauge_id, model_version, snapshot_at, count(*) FILTER (known) AS n_days, max(newest) AS last_date,
    count(*) FILTER (approval_status = 'Provisional') AS n_provisional,
    count(*) FILTER (known AND revised) AS n_revised, count(*) FILTER (NOT known AND obs_date < newest) AS n_backfilled,
    count(obs_date) - n_days - n_backfilled AS n_newer
FROM days GROUP BY run_id, gauge_id, model_version, snapshot_at
"""
