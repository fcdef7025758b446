"""DuckDB statements for decision and system health queries, and for the monitoring and daily jobs."""

from gaugecast.queries.drift_sql import HALF_YEARLY_DRIFT, drift_metrics, seasonal_sides
from gaugecast.queries.events_sql import flow_anomalies
from gaugecast.queries.features_sql import (
    FEATURE_MATRIX,
    all_feature_rows,
    feature_matrix,
)
from gaugecast.queries.forecast_sql import champion_scores, next_day_forecasts
from gaugecast.queries.ingest_sql import MERGED_READINGS, RAW_DAILY_TABLE
from gaugecast.queries.inputs_sql import (
    CURRENT_SCORES,
    FINITE_MEASURES,
    FINITE_SCORES,
    MAE,
    MEASURES,
    NSE,
    RMSE,
    age_in_days,
    finite,
    nan_to_null,
    override_tables,
    utc_date,
)
from gaugecast.queries.quality_sql import QUALITY_VERDICTS, quality_verdicts
from gaugecast.queries.registry_sql import CHAMPION_STATES
from gaugecast.queries.skill_sql import BREACH_EPISODES, FALSE_ALARM_RATES, rolling_pi

STATUS_AND_ACTION = """
CASE WHEN NOT quality_passed THEN 'data_quality' WHEN nonfinite_predictions > 0 OR model_age_days IS NULL THEN 'system'
    WHEN model_age_days > 30 THEN 'model_stale' WHEN pi IS NULL THEN 'insufficient_history'
    WHEN pi < 0 THEN 'performance_drift' WHEN is_anomaly THEN 'anomaly' WHEN drift_share >= 0.25 THEN 'data_drift'
    ELSE 'ok' END AS status,
CASE WHEN status = 'data_quality' THEN 'reject_input' WHEN status = 'system' THEN 'investigate'
    WHEN status IN ('model_stale', 'performance_drift') THEN 'retrain'
    WHEN status IN ('anomaly', 'data_drift') THEN 'flag_only' ELSE 'none' END AS action
"""

DECIDED_PASSES = f"""
SELECT *, {STATUS_AND_ACTION} FROM (
    SELECT DISTINCT * REPLACE (
        {nan_to_null("pi")} AS pi, {nan_to_null("drift_share")} AS drift_share, {nan_to_null("model_age_days")} AS model_age_days)
    FROM monitor_signals)
"""

PASS_DECISIONS = f"""
SELECT pass_id, gauge_id, as_of, status, action, drift_share IS NOT NULL AS drift_evaluated FROM ({DECIDED_PASSES})
"""

REASON_TEXTS = f"""
SELECT pass_id, status, CASE status
    WHEN 'data_quality' THEN quality_reason
    WHEN 'system' THEN if(nonfinite_predictions > 0, nonfinite_predictions || ' non-finite predictions',
        'model age unknown (tracking store unreachable)')
    WHEN 'model_stale' THEN printf('deployed model is %.0f days old (limit 30)',
        round_even({finite("model_age_days")}, 0))
    WHEN 'insufficient_history' THEN 'fewer than 90 scored days: no PI computed'
    WHEN 'performance_drift' THEN printf('rolling PI %.3f < 0.000 (worse than persistence)', {finite("pi")})
    WHEN 'anomaly' THEN printf('flow %.2f is %sx the seasonal 99th percentile; performance still healthy',
        {finite("flow_cfs")}, regexp_replace(printf('%.2f', {finite("times_p99")}), '0$', ''))
    ELSE printf('%.0f%% of watched columns drifted; performance still healthy',
        round_even({finite("100 * drift_share")}, 0))
    END AS reason
FROM ({DECIDED_PASSES}) WHERE status != 'ok'
"""

BATCH_HEALTH = f"""
SELECT s.gauge_id, run_id, scored_at, max(obs_date) AS as_of, count(*) AS rows_scored,
    count(*) - count(prediction) AS nonfinite_predictions, {age_in_days("started_at", "scored_at")} AS model_age_days,
    coalesce(nonfinite_predictions = 0 AND model_age_days <= 30, false) AS healthy
FROM ({FINITE_SCORES}) s LEFT JOIN training_runs USING (run_id) GROUP BY s.gauge_id, run_id, scored_at, started_at
"""

WEEKLY_HEALTH = f"""
WITH passes AS (
    SELECT DISTINCT pass_id, gauge_id, date_trunc('week', {utc_date("logged_at")})::DATE AS week_start, rows_scored,
        nonfinite_predictions AS unusable, {finite("duration_s")} AS seconds, {finite("model_age_days")} AS age
    FROM monitor_signals
), weeks AS (
    SELECT gauge_id, week_start, count(*) AS n_passes, coalesce(sum(unusable), 0)::BIGINT AS nonfinite_predictions,
        median(seconds) AS median_duration_s,
        sum(rows_scored) FILTER (seconds > 0)
            / sum(seconds) FILTER (seconds > 0 AND rows_scored IS NOT NULL) AS rows_per_s,
        max(age) AS max_model_age_days, count(*) - count(age) AS unknown_age_passes
    FROM passes GROUP BY ALL
)
SELECT weeks.*, weeks.median_duration_s / nullif(earlier.median_duration_s, 0) AS duration_ratio
FROM weeks LEFT JOIN weeks earlier ON earlier.gauge_id = weeks.gauge_id AND earlier.week_start = weeks.week_start - 7
"""

# Upsert a relation named ``fresh`` into the prediction log's current scores.
UPSERTED_SCORES = f"""
SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM ({CURRENT_SCORES}) ANTI JOIN fresh USING (gauge_id, obs_date)
"""
# Select the monitored columns from a relation named ``features``.
MONITORED_FEATURES = "SELECT gauge_id, obs_date, flow_t AS flow_cfs, precip_mm, tmax_c, tmin_c FROM features"


def _monitoring_pass(
    features_sql: str, quality_sql: str, batch_sql: str = "FROM features"
) -> str:
    return f"""
    WITH features AS MATERIALIZED ({features_sql}), fresh AS MATERIALIZED ({champion_scores(batch_sql)})
    SELECT gauge_id, obs_date AS as_of, {STATUS_AND_ACTION}, pi, quality_passed, is_anomaly, drift_share, rows_scored,
        nonfinite_predictions, model_age_days
    FROM (SELECT gauge_id, max(obs_date) AS obs_date, count(*) AS rows_scored,
        count(*) - count(prediction) AS nonfinite_predictions FROM fresh GROUP BY gauge_id)
    JOIN ({rolling_pi(UPSERTED_SCORES)}) USING (gauge_id, obs_date)
    JOIN ({flow_anomalies(MONITORED_FEATURES)}) USING (gauge_id, obs_date)
    JOIN (SELECT DISTINCT gauge_id, drift_share FROM ({drift_metrics(seasonal_sides(MONITORED_FEATURES))}))
        USING (gauge_id)
    JOIN (SELECT gauge_id, passed AS quality_passed FROM ({quality_sql})) USING (gauge_id)
    JOIN ({CHAMPION_STATES}) USING (gauge_id)
    """


MONITORING_PASS = _monitoring_pass(FEATURE_MATRIX, QUALITY_VERDICTS)

_REPORTED_COLUMNS = (*MEASURES, "target", "prediction")
_ERROR_METRICS = {
    "mean_error": "avg(prediction - actual)",
    "mae": MAE,
    "rmse": RMSE,
    "r2": NSE,
}
_SCORED_FEATURES = f"SELECT *, actual AS target FROM ({MONITORED_FEATURES}) JOIN fresh USING (gauge_id, obs_date)"
_SCORING_CTES = f"features AS MATERIALIZED ({FEATURE_MATRIX}), fresh AS MATERIALIZED ({champion_scores('FROM features')})"

DRIFT_EVIDENCE = f"""
WITH {_SCORING_CTES}, sides AS MATERIALIZED ({seasonal_sides(_SCORED_FEATURES)}), drift AS (
    SELECT gauge_id, {", ".join(f"max(psi) FILTER (column_name = '{name}') AS psi_{name}" for name in _REPORTED_COLUMNS)}
    FROM ({drift_metrics("FROM sides", _REPORTED_COLUMNS)}) GROUP BY ALL
), errors AS (
    SELECT gauge_id, side, {", ".join(f"{metric} AS {name}" for name, metric in _ERROR_METRICS.items())}
    FROM sides WHERE prediction IS NOT NULL GROUP BY gauge_id, side HAVING count(*) >= 30
    QUALIFY count(*) OVER (PARTITION BY gauge_id) = 2
)
SELECT totals.*, drift.* EXCLUDE (gauge_id), drift_share, psi_target >= 0.2 AS target_drifted,
    psi_prediction >= 0.2 AS prediction_drifted,
    {", ".join(f"{side[0]}.{name} AS {side}_{name}" for side in ("current", "reference") for name in _ERROR_METRICS)}
FROM (SELECT gauge_id, label AS as_of, run_id, count(*) FILTER (side = 'current') AS n_current,
    count(*) FILTER (side = 'reference') AS n_reference FROM sides GROUP BY ALL) totals
JOIN drift USING (gauge_id)
JOIN (SELECT DISTINCT gauge_id, drift_share FROM ({drift_metrics("FROM sides")})) USING (gauge_id)
LEFT JOIN (FROM errors WHERE side = 'current') c USING (gauge_id)
LEFT JOIN (FROM errors WHERE side = 'reference') r USING (gauge_id)
"""

# Maps each run date to a predicate for the rows available to that run. ``{0}`` is the timestamp column.
_ARRIVAL_FILTERS = {
    "2026-08-18": "{0} < TIMESTAMPTZ '2026-08-18 06:00:00+00'",
    "2026-08-25": "{0} < TIMESTAMPTZ '2026-08-25 06:00:00+00' AND '2026-08-20' != "
    + utc_date("{0}"),
    "2026-09-01": "true",
}
_LATEST_FEATURES = f"FROM ({FEATURE_MATRIX}) QUALIFY obs_date = max(obs_date) OVER (PARTITION BY gauge_id)"


def _readings_as_of(run_date: str) -> str:
    return f"FROM main.daily_readings WHERE {_ARRIVAL_FILTERS[run_date].format('loaded_at')}"


def _monitoring_pass_as_of(run_date: str) -> str:
    """Build the query for a single-day monitoring run.

    Scores from prior runs are appended to the log with the highest score IDs, so they take precedence.
    """
    prior_scores = (
        f"SELECT *, {2**62 + index} AS score_id "
        f"FROM ({override_tables(champion_scores(_LATEST_FEATURES), daily_readings=_readings_as_of(prior_date))})"
        for index, prior_date in enumerate(_ARRIVAL_FILTERS)
        if prior_date < run_date
    )
    logged_scores = f"FROM main.prediction_log WHERE {_ARRIVAL_FILTERS[run_date].format('scored_at')}"
    log_sql = " UNION ALL BY NAME ".join([logged_scores, *prior_scores])
    statement = f"""
    WITH gate AS MATERIALIZED ({QUALITY_VERDICTS})
    SELECT DATE '2026-09-01' AS run_date, gauge_id, as_of, n_rows, duplicates, failed_check,
        1 + (SELECT count(DISTINCT obs_date) FROM prediction_log WHERE gauge_id = d.gauge_id AND obs_date != as_of)
            AS n_scores,
        pi, is_anomaly, drift_share, status, action
    FROM ({_monitoring_pass(FEATURE_MATRIX, "FROM gate", _LATEST_FEATURES)}) d JOIN gate USING (gauge_id)
    """
    return override_tables(
        statement.replace("2026-09-01", run_date),
        daily_readings=_readings_as_of(run_date),
        prediction_log=log_sql,
    )


SUCCESSIVE_PASSES = " UNION ALL ".join(
    f"({_monitoring_pass_as_of(run_date)})" for run_date in _ARRIVAL_FILTERS
)

_HISTORY_AS_LOG = "SELECT gauge_id, obs_date, 1 AS score_id, prediction, actual, persistence FROM history"
_SCORED_READINGS = """
FROM main.daily_readings SEMI JOIN features USING (gauge_id, obs_date) SEMI JOIN history USING (gauge_id, obs_date)
"""

CALIBRATION = f"""
WITH {_SCORING_CTES}, history AS MATERIALIZED ({UPSERTED_SCORES}), swept AS (
    SELECT gauge_id, count(*) AS n_swept, count(*) FILTER (dataset_drift) AS n_alarming,
        {", ".join(f"max(psi_{column}) AS max_psi_{column}" for column in MEASURES)}
    FROM ({override_tables(HALF_YEARLY_DRIFT, daily_readings=_SCORED_READINGS)}) GROUP BY ALL
)
SELECT gauge_id, n_scores, n_own_scores, coalesce(rates.n_windows, 0) AS n_windows, median_pi, share_below_zero,
    episodes_below_zero, CASE WHEN rates.n_windows > 0 THEN coalesce(n_rows, 0) END AS longest_episode,
    suggested_threshold, coalesce(n_swept, 0) AS drift_windows, coalesce(n_alarming, 0) AS windows_alarming,
    {", ".join(f"max_psi_{column}" for column in MEASURES)}
FROM (SELECT gauge_id, count(*) AS n_scores, count(*) - count(score_id) AS n_own_scores FROM history GROUP BY ALL)
LEFT JOIN (FROM ({override_tables(FALSE_ALARM_RATES, prediction_log=_HISTORY_AS_LOG)}) WHERE window_rows = 90) rates
    USING (gauge_id)
LEFT JOIN (FROM ({override_tables(BREACH_EPISODES, prediction_log=_HISTORY_AS_LOG)}) WHERE is_longest) USING (gauge_id)
LEFT JOIN swept USING (gauge_id)
"""

DAILY_REPORT = f"""
WITH history AS MATERIALIZED (
    SELECT *, coalesce(copies - 1, 0) AS repeats, DATE '2026-09-01' AS check_date FROM ({MERGED_READINGS})
    LEFT JOIN (SELECT gauge_id, obs_date, count(*) AS copies FROM ({RAW_DAILY_TABLE}) GROUP BY ALL)
        USING (gauge_id, obs_date)
), gate AS MATERIALIZED ({quality_verdicts("FROM history")}),
passing AS MATERIALIZED (SELECT {FINITE_MEASURES} FROM history SEMI JOIN (FROM gate WHERE passed) USING (gauge_id)),
forecasts AS MATERIALIZED ({next_day_forecasts(all_feature_rows("FROM passing"))}),
decisions AS (
    FROM ({_monitoring_pass(feature_matrix("FROM passing"), "FROM gate")})
    SEMI JOIN (FROM forecasts WHERE outcome IN ('ok', 'nonfinite')) USING (gauge_id)
)
SELECT gauge_id, failed_check, as_of_date, outcome, predicted_flow_cfs, pi,
    if(passed, status, 'data_quality') AS status,
    if(passed, action, 'reject_input') AS action, coalesce(decisions.action = 'retrain', false) AS retrain
FROM gate LEFT JOIN forecasts USING (gauge_id) LEFT JOIN decisions USING (gauge_id)
"""
