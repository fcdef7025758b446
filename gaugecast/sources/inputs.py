"""Schemas and readers for upstream tables. Each is a ``<name>.parquet`` file or directory in one input directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.sources.files import escape_glob

TREES_TYPE = "ARRAY<STRUCT<predictors: ARRAY<STRING>, thresholds: ARRAY<DOUBLE>, leaves: ARRAY<DOUBLE>>>"
# A model's output is base_score plus the sum of its tree outputs.
MODEL_SCHEMA = f"base_score DOUBLE, predictor_names ARRAY<STRING>, trees {TREES_TYPE}"
HYPERPARAMS_SCHEMA = (
    "max_depth INT, min_child_weight INT, subsample DOUBLE, colsample_bytree DOUBLE, reg_lambda DOUBLE, "
    "learning_rate DOUBLE, n_estimators INT"
)

INPUT_SCHEMAS = {
    "gauges": (
        "gauge_id BIGINT, site_code STRING, site_name STRING, latitude DOUBLE, longitude DOUBLE, "
        "drainage_area_sqmi DOUBLE, start_date DATE, min_rows INT"
    ),
    "daily_readings": (
        "reading_id BIGINT, gauge_id BIGINT, obs_date DATE, flow_cfs DOUBLE, approval_status STRING, "
        "qualifier STRING, last_modified TIMESTAMP, precip_mm DOUBLE, tmax_c DOUBLE, tmin_c DOUBLE, "
        "loaded_at TIMESTAMP"
    ),
    "flow_pages": (
        "page_id BIGINT, gauge_id BIGINT, fetch_id BIGINT, followed_href STRING, fetched_at TIMESTAMP, payload STRING"
    ),
    "weather_responses": "response_id BIGINT, gauge_id BIGINT, fetched_at TIMESTAMP, payload STRING",
    "forecast_requests": (
        "request_id BIGINT, gauge_id BIGINT, received_at TIMESTAMP, observations "
        "ARRAY<STRUCT<obs_date: STRING, flow_cfs: DOUBLE, precip_mm: DOUBLE, tmax_c: DOUBLE, tmin_c: DOUBLE>>"
    ),
    "model_versions": f"run_id STRING, gauge_id BIGINT, model_version BIGINT, registered_at TIMESTAMP, {MODEL_SCHEMA}",
    "champion_moves": "move_id BIGINT, gauge_id BIGINT, model_version BIGINT, moved_at TIMESTAMP",
    "training_runs": (
        "run_id STRING, gauge_id BIGINT, experiment STRING, tuning_method STRING, started_at TIMESTAMP, "
        "duration_s DOUBLE, test_rmse DOUBLE, test_mae DOUBLE, test_nse DOUBLE, test_pi DOUBLE, promoted STRING, "
        "promotion_reason STRING"
    ),
    "tuning_trials": (
        f"trial_id BIGINT, run_id STRING, gauge_id BIGINT, trial_no INT, {HYPERPARAMS_SCHEMA}, "
        "fold_rmse ARRAY<DOUBLE>, finished_at TIMESTAMP"
    ),
    "prediction_log": (
        "score_id BIGINT, gauge_id BIGINT, obs_date DATE, run_id STRING, prediction DOUBLE, actual DOUBLE, "
        "persistence DOUBLE, scored_at TIMESTAMP"
    ),
    "monitor_signals": (
        "pass_id BIGINT, gauge_id BIGINT, logged_at TIMESTAMP, as_of DATE, quality_passed BOOLEAN, "
        "quality_reason STRING, pi DOUBLE, drift_share DOUBLE, is_anomaly BOOLEAN, flow_cfs DOUBLE, "
        "times_p99 DOUBLE, rows_scored BIGINT, duration_s DOUBLE, nonfinite_predictions BIGINT, model_age_days DOUBLE"
    ),
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_available_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read only the declared columns present in the files, for jobs that must detect missing columns."""
    available_columns = spark.read.parquet(f"{folder}/{name}.parquet").columns
    df = read_input(spark, folder, name)
    return df.selectExpr(
        *(column for column in df.columns if column in available_columns)
    )


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # By default Spark skips files over a week older than the newest one. Raise the limit so late files are still read.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{escape_glob(folder)}/{{{name}.parquet}}")
