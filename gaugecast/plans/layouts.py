"""Schemas and storage layouts for all output tables."""

from gaugecast.operators.drift import ERROR_METRICS
from gaugecast.operators.features import (
    MAX_LOOKBACK,
    LABELS,
    PREDICTORS,
    predictor_names,
)
from gaugecast.operators.quality import TOTALS_SCHEMA
from gaugecast.operators.readings import MEASURES
from gaugecast.operators.requests import OUTCOMES
from gaugecast.operators.stability import SIDES
from gaugecast.operators.training import FITTED_MODEL_SCHEMA
from gaugecast.sources.inputs import INPUT_SCHEMAS, HYPERPARAMS_SCHEMA
from gaugecast.sources.tables import TableLayout

_GAUGE_KEYS = ("gauge_id",)
_DAILY_LAYOUT_ARGS = {"keys": ("gauge_id", "obs_date"), "dated_by": "obs_date"}
_PER_PASS_LAYOUT_ARGS = {"keys": ("gauge_id", "as_of"), "dated_by": "as_of"}

_GAUGE_DAY_SCHEMA = "gauge_id BIGINT, obs_date DATE"
_PROVENANCE_SCHEMA = "approval_status STRING, qualifier STRING, last_modified TIMESTAMP"
_FLOW_SCHEMA = f"flow_cfs DOUBLE, {_PROVENANCE_SCHEMA}"
_WEATHER_SCHEMA = "precip_mm DOUBLE, tmax_c DOUBLE, tmin_c DOUBLE"
_READING_SCHEMA = (
    f"{_GAUGE_DAY_SCHEMA}, reading_id BIGINT, {_FLOW_SCHEMA}, {_WEATHER_SCHEMA}"
)
_FLOW_RECORD_SCHEMA = f"page_id BIGINT, record_no INT, gauge_id BIGINT, fetch_id BIGINT, obs_date DATE, {_FLOW_SCHEMA}"
_SCORE_VALUES_SCHEMA = "prediction DOUBLE, actual DOUBLE, persistence DOUBLE"
_SCORE_SCHEMA = f"run_id STRING, {_SCORE_VALUES_SCHEMA}, error DOUBLE, se_model DOUBLE, se_persistence DOUBLE"
_REPLAYED_DAY_SCHEMA = f"{_GAUGE_DAY_SCHEMA}, flow_cfs DOUBLE, {_WEATHER_SCHEMA}, complete BOOLEAN, totals {TOTALS_SCHEMA}"
_REQUEST_SCHEMA = (
    "request_id BIGINT, gauge_id BIGINT, received_at TIMESTAMP, outcome STRING"
)
_SAVED_MODEL_SCHEMA = f"run_id STRING, model_version BIGINT, {FITTED_MODEL_SCHEMA}"
_SEARCH_SCHEMA = "searched_at TIMESTAMP, tuning_method STRING"
_SEARCH_RESULT_SCHEMA = (
    f"{_SEARCH_SCHEMA}, n_trials INT, duration_s DOUBLE, best_cv_rmse DOUBLE, {HYPERPARAMS_SCHEMA}, test_rmse DOUBLE, "
    "test_mae DOUBLE, test_nse DOUBLE, test_pi DOUBLE, efficiency DOUBLE"
)

_CSV_LAYOUT_ARGS = {"file_format": "csv", "options": {"header": "true", "escape": '"'}}
# A single model row can be megabytes in size. Readers decode a whole row group at a time, so keep row groups small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _numeric_schema(*names: str) -> str:
    return ", ".join(
        f"{name} {'INT' if name in ('month_no', 'is_high_flow') else 'DOUBLE'}"
        for name in names
    )


def feature_layout(max_lookback: int = MAX_LOOKBACK) -> TableLayout:
    """Return the feature table layout for the given maximum lookback."""
    return TableLayout(
        f"{_GAUGE_DAY_SCHEMA}, {_numeric_schema(*predictor_names(max_lookback), *LABELS)}, {_PROVENANCE_SCHEMA}",
        **_DAILY_LAYOUT_ARGS,
    )


LAYOUTS = {
    # Ingest
    "flow_records": TableLayout(_FLOW_RECORD_SCHEMA),
    "weather_days": TableLayout(
        f"response_id BIGINT, day_no INT, {_GAUGE_DAY_SCHEMA}, {_WEATHER_SCHEMA}"
    ),
    "raw_daily": TableLayout(
        f"page_id BIGINT, record_no INT, {_GAUGE_DAY_SCHEMA}, {_FLOW_SCHEMA}, {_WEATHER_SCHEMA}"
    ),
    "quarantined_pages": TableLayout(
        f"{INPUT_SCHEMAS['flow_pages']}, problem STRING", ("page_id",)
    ),
    "quarantined_responses": TableLayout(
        f"{INPUT_SCHEMAS['weather_responses']}, problem STRING", ("response_id",)
    ),
    "undated_records": TableLayout(_FLOW_RECORD_SCHEMA),
    "reading_history": TableLayout(
        f"{_READING_SCHEMA}, loaded_at TIMESTAMP, change STRING", **_DAILY_LAYOUT_ARGS
    ),
    "compact_readings": TableLayout(
        f"{_READING_SCHEMA}, deliveries BIGINT, obs_year INT",
        partitions={"obs_year": "year(obs_date)"},
    ),
    # Quality
    "quality_verdicts": TableLayout(
        "gauge_id BIGINT, passed BOOLEAN, failed_check STRING, n_rows BIGINT, duplicates BIGINT, "
        "missing_days BIGINT, first_missing DATE, stale_days INT, reason STRING"
    ),
    "quarantined_readings": TableLayout(f"{_READING_SCHEMA}, rules ARRAY<STRING>"),
    "accepted_readings": TableLayout(_READING_SCHEMA),
    # Features
    "features": feature_layout(),
    "affected_features": TableLayout(f"{feature_layout().schema}, complete BOOLEAN"),
    "feature_changes": TableLayout(
        f"{feature_layout().schema}, change STRING, changed_columns ARRAY<STRING>"
    ),
    # Forecasts
    "forecasts": TableLayout(
        "gauge_id BIGINT, as_of_date DATE, outcome STRING, predicted_flow_cfs DOUBLE, run_id STRING, "
        "missing_predictors ARRAY<STRING>"
    ),
    "served_requests": TableLayout(
        f"{_REQUEST_SCHEMA}, as_of_date DATE, predicted_flow_cfs DOUBLE, run_id STRING"
    ),
    "rejected_requests": TableLayout(_REQUEST_SCHEMA),
    "span_scores": TableLayout(f"{_GAUGE_DAY_SCHEMA}, {_SCORE_SCHEMA}"),
    "served_scores": TableLayout(
        f"{_GAUGE_DAY_SCHEMA}, model_version BIGINT, {_SCORE_SCHEMA}"
    ),
    "unregistered_versions": TableLayout("gauge_id BIGINT, model_version BIGINT"),
    "unscored_gauges": TableLayout("gauge_id BIGINT, reason STRING"),
    # Monitoring. Scores computed here have a null score_id and take precedence over logged scores.
    "prediction_history": TableLayout(
        f"{_GAUGE_DAY_SCHEMA}, score_id BIGINT, {_SCORE_SCHEMA}",
        precedence=("score_id IS NULL", "score_id"),
        **_DAILY_LAYOUT_ARGS,
    ),
    "drift_figures": TableLayout(
        "gauge_id BIGINT, as_of DATE, column_name STRING, n_current BIGINT, n_reference BIGINT, psi DOUBLE, "
        "psi_limit DOUBLE, drifted BOOLEAN, drift_share DOUBLE, dataset_drift BOOLEAN",
        ("gauge_id", "as_of", "column_name"),
        dated_by="as_of",
    ),
    "drift_evidence": TableLayout(
        "gauge_id BIGINT, as_of DATE, run_id STRING, n_current BIGINT, n_reference BIGINT, "
        f"{_numeric_schema(*(f'psi_{column}' for column in (*MEASURES, 'target', 'prediction')))}, drift_share DOUBLE, "
        "target_drifted BOOLEAN, prediction_drifted BOOLEAN, "
        f"{_numeric_schema(*(f'{side}_{metric}' for side in SIDES for metric in ERROR_METRICS))}",
        **_PER_PASS_LAYOUT_ARGS,
    ),
    "calibration": TableLayout(
        "gauge_id BIGINT, n_scores BIGINT, n_own_scores BIGINT, n_windows BIGINT, median_pi DOUBLE, "
        "share_below_zero DOUBLE, episodes_below_zero BIGINT, longest_episode BIGINT, suggested_threshold DOUBLE, "
        f"drift_windows BIGINT, windows_alarming BIGINT, {_numeric_schema(*(f'max_psi_{column}' for column in MEASURES))}"
    ),
    "alerts": TableLayout(
        "pass_id BIGINT, gauge_id BIGINT, as_of DATE, logged_at TIMESTAMP, status STRING, action STRING, "
        "reason STRING, pi DOUBLE, threshold DOUBLE, quality_passed BOOLEAN, is_anomaly BOOLEAN, flow_cfs DOUBLE, "
        "times_p99 DOUBLE, drift_evaluated BOOLEAN, drift_share DOUBLE, rows_scored BIGINT, duration_s DOUBLE, "
        "rows_per_s DOUBLE, nonfinite_predictions BIGINT, model_age_days DOUBLE, origin STRING",
        dated_by="as_of",
    ),
    "daily_reports": TableLayout(
        "run_at TIMESTAMP, gauge_id BIGINT, failed_check STRING, as_of_date DATE, outcome STRING, "
        "predicted_flow_cfs DOUBLE, pi DOUBLE, status STRING, action STRING, retrain BOOLEAN"
    ),
    # Registry. These three extend the input tables of the same names. Imported moves keep their source id in delivered_id.
    "model_versions": TableLayout(
        f"{_SAVED_MODEL_SCHEMA}, registered_at TIMESTAMP",
        options=_SMALL_ROW_GROUP_OPTIONS,
    ),
    "champion_moves": TableLayout(
        f"{INPUT_SCHEMAS['champion_moves']}, delivered_id BIGINT"
    ),
    "training_runs": TableLayout(
        f"{INPUT_SCHEMAS['training_runs']}, model_version BIGINT, n_train BIGINT, n_test BIGINT, {HYPERPARAMS_SCHEMA}, "
        "settings_source STRING, champion_version BIGINT, champion_rmse DOUBLE, champion_mae DOUBLE, "
        "champion_nse DOUBLE, champion_pi DOUBLE"
    ),
    "rollbacks": TableLayout(
        "gauge_id BIGINT, from_version BIGINT, to_version BIGINT, rolled_back BOOLEAN, serving_version BIGINT"
    ),
    "promotions": TableLayout(
        "gauge_id BIGINT, from_version BIGINT, named_version BIGINT, outcome STRING, serving_version BIGINT"
    ),
    # Experiments and tuning
    "experiment_models": TableLayout(
        f"experiment STRING, {_SAVED_MODEL_SCHEMA}", options=_SMALL_ROW_GROUP_OPTIONS
    ),
    "backtest_scores": TableLayout(f"{_GAUGE_DAY_SCHEMA}, {_SCORE_SCHEMA}"),
    "backtest_false_alarms": TableLayout(
        "gauge_id BIGINT, window_rows INT, n_windows BIGINT, median_pi DOUBLE, min_pi DOUBLE, p01 DOUBLE, p05 DOUBLE, "
        "share_below_zero DOUBLE, episodes_below_zero BIGINT, suggested_threshold DOUBLE"
    ),
    "search_trials": TableLayout(
        f"{_SEARCH_SCHEMA}, trial_no INT, {HYPERPARAMS_SCHEMA}, fold_rmse ARRAY<DOUBLE>, cv_rmse DOUBLE"
    ),
    "search_results": TableLayout(_SEARCH_RESULT_SCHEMA),
    "tuning_comparison": TableLayout(
        f"{_SEARCH_RESULT_SCHEMA}, selected BOOLEAN", **_CSV_LAYOUT_ARGS
    ),
    "past_search_comparison": TableLayout(
        "run_id STRING, gauge_id BIGINT, tuning_method STRING, n_trials BIGINT, best_cv_rmse DOUBLE, "
        "best_trial_no INT, efficiency DOUBLE, duration_s DOUBLE, test_rmse DOUBLE, test_nse DOUBLE, test_pi DOUBLE",
        **_CSV_LAYOUT_ARGS,
    ),
    "gauge_settings": TableLayout(
        "gauge_id BIGINT, run_id STRING, trial_no INT, tuning_method STRING, best_cv_rmse DOUBLE, test_rmse DOUBLE, "
        f"{HYPERPARAMS_SCHEMA}, selected_at TIMESTAMP"
    ),
    # Streaming. A ``tail`` column stores a gauge's last few rows as state for its next incremental update.
    "daily_flows": TableLayout(
        f"{_GAUGE_DAY_SCHEMA}, page_id BIGINT, record_no INT, {_FLOW_SCHEMA}",
        precedence=("page_id", "record_no"),
        **_DAILY_LAYOUT_ARGS,
    ),
    "load_bitmaps": TableLayout(
        "gauge_id BIGINT, load_date DATE, word BIGINT, newest_date DATE, readings BIGINT, late BIGINT, "
        "incomplete BIGINT, out_of_range BIGINT",
        ("gauge_id", "load_date", "word"),
    ),
    "load_checks": TableLayout(
        "gauge_id BIGINT, load_date DATE, n_readings BIGINT, newest_date DATE, n_late BIGINT, n_incomplete BIGINT, "
        "n_out_of_range BIGINT",
        ("gauge_id", "load_date"),
    ),
    "latest_features": TableLayout(
        f"gauge_id BIGINT, as_of_date DATE, ready BOOLEAN, {_numeric_schema(*PREDICTORS)}, "
        f"tail ARRAY<STRUCT<obs_date DATE, reading_id BIGINT, flow_cfs DOUBLE, {_WEATHER_SCHEMA}>>",
        _GAUGE_KEYS,
    ),
    "settled_forecasts": TableLayout(
        f"{_GAUGE_DAY_SCHEMA}, run_id STRING, prediction DOUBLE, settled_actual DOUBLE, error DOUBLE, settled BOOLEAN",
        **_DAILY_LAYOUT_ARGS,
    ),
    "retrain_triggers": TableLayout(
        "gauge_id BIGINT, as_of DATE, window_start DATE, n_rows BIGINT, pi DOUBLE, retrain BOOLEAN, "
        f"tail ARRAY<STRUCT<obs_date DATE, score_id BIGINT, {_SCORE_VALUES_SCHEMA}>>",
        _GAUGE_KEYS,
    ),
    "recent_alerts": TableLayout(
        "gauge_id BIGINT, tail ARRAY<STRUCT<logged_at TIMESTAMP, pass_id BIGINT, as_of DATE, status STRING, "
        "action STRING, pi DOUBLE, drift_share DOUBLE, model_age_days DOUBLE, rows_scored BIGINT>>",
        _GAUGE_KEYS,
    ),
    "request_outcomes": TableLayout(
        f"hour_start TIMESTAMP, n_requests BIGINT, {', '.join(f'n_{outcome} BIGINT' for outcome in OUTCOMES)}",
        ("hour_start",),
    ),
    "replay_landing": TableLayout(
        f"{INPUT_SCHEMAS['daily_readings']}, tick DATE",
        partitions={"tick": "obs_date"},
        options={"recursiveFileLookup": "true"},
    ),
    "replay_days": TableLayout(_REPLAYED_DAY_SCHEMA, **_DAILY_LAYOUT_ARGS),
    "replay_window": TableLayout(
        f"{_REPLAYED_DAY_SCHEMA}, previous_date DATE, fresh BOOLEAN, settles BOOLEAN"
    ),
    "replay_decisions": TableLayout(
        "gauge_id BIGINT, as_of DATE, prediction DOUBLE, pi DOUBLE, quality_passed BOOLEAN, is_anomaly BOOLEAN, "
        "drift_share DOUBLE, status STRING, action STRING",
        **_PER_PASS_LAYOUT_ARGS,
    ),
}
