"""DuckDB SQL for the final output tables of the streaming jobs."""

from gaugecast.queries.drift_sql import drift_metrics, seasonal_sides
from gaugecast.queries.events_sql import flow_anomalies
from gaugecast.queries.features_sql import ALL_FEATURE_ROWS, FEATURE_MATRIX, PREDICTORS
from gaugecast.queries.forecast_sql import REQUEST_RESPONSES, champion_scores
from gaugecast.queries.ingest_sql import IN_SCOPE_RECORDS
from gaugecast.queries.inputs_sql import (
    CURRENT_READINGS,
    CURRENT_SCORES,
    MEASURES,
    PI,
    log_flow,
    nan_to_null,
    utc_date,
)
from gaugecast.queries.monitoring_sql import (
    DECIDED_PASSES,
    UPSERTED_SCORES,
    STATUS_AND_ACTION,
    MONITORED_FEATURES,
)
from gaugecast.queries.quality_sql import DAYS_WITH_DUPLICATES, quality_verdicts
from gaugecast.queries.registry_sql import CHAMPION_STATES
from gaugecast.queries.skill_sql import rolling_pi

_TICK_WINDOWS = (
    "SELECT gauge_id, obs_date AS label, obs_date AS last_day, 90 AS width FROM fresh"
)
_DAYS_AT_EACH_TICK = f"""
SELECT * FROM ({DAYS_WITH_DUPLICATES}) JOIN (SELECT gauge_id, check_date FROM ticks) USING (gauge_id)
WHERE obs_date <= check_date
"""

REPLAYED_DECISIONS = f"""
WITH features AS MATERIALIZED ({FEATURE_MATRIX}),
fresh AS MATERIALIZED ({champion_scores("FROM features WHERE obs_date >= '2026-08-01'")}),
ticks AS MATERIALIZED (
    SELECT gauge_id, fresh.obs_date, prediction, (prediction IS NULL)::INT AS nonfinite_predictions,
        min(later.obs_date) AS check_date
    FROM fresh JOIN daily_readings later USING (gauge_id) WHERE later.obs_date > fresh.obs_date GROUP BY ALL
)
SELECT gauge_id, obs_date AS as_of, prediction, pi, quality_passed, is_anomaly, drift_share, {STATUS_AND_ACTION}
FROM ticks
JOIN ({rolling_pi(UPSERTED_SCORES)}) USING (gauge_id, obs_date)
JOIN ({flow_anomalies(MONITORED_FEATURES)}) USING (gauge_id, obs_date)
JOIN (SELECT DISTINCT gauge_id, label AS obs_date, drift_share
    FROM ({drift_metrics(seasonal_sides(MONITORED_FEATURES, _TICK_WINDOWS))})) USING (gauge_id, obs_date)
JOIN (SELECT gauge_id, check_date, passed AS quality_passed FROM ({quality_verdicts(_DAYS_AT_EACH_TICK)}))
    USING (gauge_id, check_date)
JOIN ({CHAMPION_STATES}) USING (gauge_id)
"""

DAILY_FLOWS = f"""
SELECT gauge_id, obs_date, page_id, flow_cfs, approval_status, qualifier, last_modified FROM ({IN_SCOPE_RECORDS})
QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY page_id DESC, record_no DESC) = 1
"""

LOAD_CHECKS = f"""
SELECT gauge_id, load_date, count(*) AS n_readings, max(obs_date) AS newest_date,
    count(*) FILTER (obs_date < load_date - 3) AS n_late,
    count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in MEASURES)}) AS n_incomplete,
    count(*) FILTER (flow_cfs < 0 OR flow_cfs > 100000 OR tmax_c > 60 OR tmin_c < -60) AS n_out_of_range
FROM (SELECT DISTINCT reading_id, gauge_id, obs_date, {utc_date("loaded_at")} AS load_date,
    {", ".join(f"{nan_to_null(column)} AS {column}" for column in MEASURES)} FROM daily_readings)
GROUP BY ALL
"""

LATEST_PREDICTORS = f"""
SELECT gauge_id, obs_date AS as_of_date, len(missing_predictors) = 0 AS ready, {", ".join(PREDICTORS)}
FROM ({ALL_FEATURE_ROWS}) WHERE next_date IS NULL
"""

SETTLED_FORECASTS = f"""
SELECT s.gauge_id, s.obs_date, run_id, prediction, {log_flow("flow_cfs")} AS settled_actual,
    prediction - settled_actual AS error, settled_actual IS NOT NULL AS settled
FROM ({CURRENT_SCORES}) s LEFT JOIN ({CURRENT_READINGS}) r ON r.gauge_id = s.gauge_id AND r.obs_date = s.obs_date + 1
"""

RETRAIN_TRIGGERS = f"""
SELECT gauge_id, max(obs_date) AS as_of, min(obs_date) AS window_start, count(*) AS n_rows,
    CASE WHEN count(prediction + actual + persistence) = 90 THEN {PI} END AS pi, coalesce(pi < 0, false) AS retrain
FROM (FROM ({CURRENT_SCORES}) QUALIFY row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date DESC) <= 90)
GROUP BY gauge_id
"""

RECENT_ALERTS = f"""
SELECT gauge_id, row_number() OVER (PARTITION BY gauge_id ORDER BY logged_at DESC, pass_id DESC)::INT AS recency,
    pass_id, as_of, status, action, pi, drift_share, model_age_days, rows_scored
FROM ({DECIDED_PASSES}) QUALIFY recency <= 8
"""

HOURLY_OUTCOMES = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'too_short') AS n_too_short,
    count(*) FILTER (outcome = 'invalid') AS n_invalid, count(*) FILTER (outcome = 'no_model') AS n_no_model,
    count(*) FILTER (outcome = 'nonfinite') AS n_nonfinite
FROM ({REQUEST_RESPONSES}) JOIN (SELECT DISTINCT request_id, received_at FROM forecast_requests) USING (request_id)
GROUP BY ALL
"""
