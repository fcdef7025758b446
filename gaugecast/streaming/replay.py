"""Replay historical data through the monitor, one tick per date, as the live service would have received it.

A tick never scans a gauge's full history. ``replay_window`` holds each gauge's last 31 days with the running totals
needed for quality checks, and ``replay_days`` is read only for the tick's seasonal reference periods.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import MonitorLimits
from gaugecast.functions.dates import (
    date_literal,
    in_seasonal_reference,
    in_date_range,
    timestamp_literal,
)
from gaugecast.functions.windows import OVER_GAUGE_BY_DATE
from gaugecast.operators.drift import compute_daily_drift
from gaugecast.operators.events import flow_anomalies
from gaugecast.operators.features import (
    HISTORY_ROWS,
    with_complete_flag,
    with_predictors,
)
from gaugecast.operators.quality import (
    apply_checks,
    get_latest_with_duplicate_counts,
    profile_from_totals,
    with_running_totals,
)
from gaugecast.operators.readings import MEASURES, with_finite_measures
from gaugecast.operators.registry import champion_ages
from gaugecast.operators.scoring import score_features
from gaugecast.operators.skill import rolling_skill
from gaugecast.operators.spans import prune_to_latest_days
from gaugecast.plans.monitor import (
    log_decisions,
    quality_signals,
    record_scores,
    update_prediction_history,
)
from gaugecast.plans.workspace import Workspace
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    project,
    salted_join,
    top_n_per_key,
)
from gaugecast.session import estimate_num_partitions, run_concurrently
from gaugecast.sources import files
from gaugecast.sources.deliveries import IncrementalFiles
from gaugecast.sources.scratch import materialize
from gaugecast.sources.tables import Table
from gaugecast.streaming.runner import run_stream

_OUT_OF_ORDER_MESSAGE = "day files came out of order: a replay needs an output folder in which files can be dated"


def replay(
    ws: Workspace,
    first_date: date,
    now: datetime,
    ticks_per_batch: int = 1,
    files_per_tick: int = 1,
) -> DataFrame:
    """Stage readings from ``first_date`` on as daily files, stream them through the monitor and return the decisions.

    Signals are point-in-time correct, so ``ticks_per_batch`` and ``files_per_tick`` affect only performance. A
    workspace holds one replay. A rerun finishes the staged files, then processes newly delivered input files. Any
    gauge with late or revised readings in those files is replayed again from ``first_date``.
    """
    landing_table = ws.table("replay_landing")
    decisions_table = ws.table("replay_decisions")
    update_prediction_history(ws)
    history = ws.table("prediction_history").read(end=first_date - timedelta(1))
    prior_scores = materialize(
        top_n_per_key(
            history, GAUGE_KEYS, "obs_date DESC", ws.config.monitor.pi_window_rows
        )
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # Ignore uncommitted files left by an interrupted write; their dates are staged again on retry.
        committed = batch.filter(
            batch.folder.isin(
                [commit.name for commit in landing_table.finished_writes()]
            )
        )
        window_df = ws.table("replay_window").replace(
            _extend_tails(_read_tails(ws), committed), tag
        )
        ws.table("replay_days").upsert(window_df.filter("fresh OR settles"), tag)
        _monitor_ticks(ws, window_df, prior_scores, first_date, now, tag)

    def process_staged_files() -> None:
        files.set_mtimes_in_name_order(
            ws.spark, landing_table.finished_writes()[-1].path
        )
        options = {
            "maxFilesPerTrigger": ticks_per_batch * files_per_tick,
            "maxFileAge": "36500d",
        }
        reader = ws.spark.readStream.schema(landing_table.layout.schema).options(
            **options, **landing_table.layout.options
        )
        readings = reader.parquet(f"{files.escape_glob(landing_table.path)}/[0-9]*")
        run_stream(
            ws,
            "replay",
            derive_columns(readings, folder="split_part(_metadata.file_path, '/', -3)"),
            process_batch,
        )

    if landing_table.exists():
        process_staged_files()
    if deliveries := ws.deliveries("daily_readings", "replay_landing"):
        _prepare_replay(ws, deliveries, first_date, files_per_tick)
        deliveries.acknowledge()
        process_staged_files()
    # A revision may have removed a previously evaluated day from the feature matrix.
    complete_days = project(
        ws.table("replay_days").read(first_date).filter("complete"),
        "gauge_id",
        as_of="obs_date",
    )
    return decisions_table.read().join(
        complete_days, ["gauge_id", "as_of"], "left_semi"
    )


def _prepare_replay(
    ws: Workspace, deliveries: IncrementalFiles, first_date: date, files_per_tick: int
) -> None:
    """Initialize state from history for new or reset gauges, and stage the readings to replay as daily files."""
    landing_table = ws.table("replay_landing")
    is_replayed = in_date_range("obs_date", first_date, None)
    tails = _read_tails(ws)
    readings = deliveries.rows()
    if landing_table.exists():
        max_staged_dates = aggregate(
            landing_table.read(), GAUGE_KEYS, reached="max(obs_date)"
        )
        date_bounds = aggregate(readings, GAUGE_KEYS, obs_date="min(obs_date)").join(
            max_staged_dates, GAUGE_KEYS, "left"
        )
        reset_gauges = date_bounds.filter(
            f"obs_date <= reached OR NOT {is_replayed}"
        ).select("gauge_id")
        full_history = salted_join(
            ws.input("daily_readings"), reset_gauges, GAUGE_KEYS, "obs_date"
        )
        readings = full_history.unionByName(
            salted_join(readings, reset_gauges, GAUGE_KEYS, "obs_date", "left_anti")
        )
        tails = tails.join(reset_gauges, GAUGE_KEYS, "left_anti")
    history = _extend_tails(
        tails.limit(0),
        readings.filter(f"NOT {is_replayed}"),
        estimate_num_partitions(readings),
    )
    history = ws.table("replay_days").upsert(history, deliveries.tag)
    new_tails = top_n_per_key(
        prune_to_latest_days(history, HISTORY_ROWS),
        GAUGE_KEYS,
        "obs_date DESC",
        HISTORY_ROWS,
    )
    ws.table("replay_window").replace(
        tails.unionByName(new_tails, allowMissingColumns=True), deliveries.tag
    )
    # Write all rows for a gauge and date to one file so they are never split across micro-batches.
    partitioned = readings.filter(is_replayed).repartition(
        "obs_date", F.pmod(F.hash("gauge_id"), F.lit(files_per_tick))
    )
    landing_table.append(partitioned, deliveries.tag)


def _read_tails(ws: Workspace) -> DataFrame:
    return top_n_per_key(
        ws.table("replay_window").read(), GAUGE_KEYS, "obs_date DESC", HISTORY_ROWS
    )


def _extend_tails(
    tails: DataFrame, readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Append readings to the tails as ``fresh``. ``settles`` flags days whose outcome (next reading) just arrived."""
    df = tails.drop("complete").unionByName(
        get_latest_with_duplicate_counts(readings), allowMissingColumns=True
    )
    if num_partitions:
        df = df.repartition(num_partitions, *GAUGE_KEYS)
    is_out_of_order = (
        f"totals IS NULL AND lead(totals) {OVER_GAUGE_BY_DATE} IS NOT NULL"
    )
    df = derive_columns(
        df,
        fresh=f"if({is_out_of_order}, raise_error('{_OUT_OF_ORDER_MESSAGE}'), totals IS NULL)",
        settles=f"lead(totals IS NULL, 1, false) {OVER_GAUGE_BY_DATE}",
    )
    return with_complete_flag(with_finite_measures(with_running_totals(df))).select(
        tails.columns
    )


def _monitor_ticks(
    ws: Workspace,
    window_df: DataFrame,
    prior_scores: DataFrame,
    first_date: date,
    now: datetime,
    tag: str,
) -> None:
    """Score the days whose outcomes arrived in this batch and log their monitoring decisions."""
    window_df = derive_columns(
        window_df,
        due=f"settles AND complete AND {in_date_range('obs_date', first_date, None)}",
    )
    start, end = window_df.selectExpr(
        "min(obs_date) FILTER (WHERE due)", "max(obs_date) FILTER (WHERE fresh)"
    ).first()
    if start is None:
        return
    champions = ws.champions()
    features = with_predictors(
        window_df.select(*GAUGE_DAY_KEYS, *MEASURES, "due")
    ).filter("due")
    scores, data_signals = run_concurrently(
        ws.spark,
        lambda: record_scores(ws, score_features(features, champions), tag),
        lambda: materialize(_compute_data_signals(ws, window_df, start, end)),
    )
    replayed_scores = ws.table("prediction_history").read(first_date, end)
    skill = rolling_skill(
        prior_scores.unionByName(replayed_scores), ws.config.monitor.pi_window_rows
    )
    model_ages = champion_ages(champions, ws.registry("training_runs"), now).select(
        "gauge_id", "model_age_days"
    )
    signals = derive_columns(
        scores.join(data_signals, GAUGE_DAY_KEYS)
        .join(skill, GAUGE_DAY_KEYS)
        .join(model_ages, GAUGE_KEYS),
        as_of="obs_date",
        logged_at=timestamp_literal(now),
        rows_scored="1",
        nonfinite_predictions="int(prediction IS NULL)",
    )
    predictions = project(scores, "gauge_id", "prediction", as_of="obs_date")
    decisions = log_decisions(ws, signals, "replay", tag)
    ws.table("replay_decisions").upsert(
        decisions.join(predictions, ["gauge_id", "as_of"]), tag
    )


def _compute_data_signals(
    ws: Workspace, window_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute quality, anomaly and drift signals for each ``due`` day, as of the arrival of its outcome."""
    days_table = ws.table("replay_days")
    quality = ws.config.quality
    limits = ws.config.monitor
    lookback = timedelta(quality.recent_rows)
    profile = profile_from_totals(
        window_df.filter("fresh"),
        days_table.read(start - lookback, end - lookback),
        quality,
    )
    check_results = apply_checks(profile, ws.input("gauges"), "obs_date", quality)
    drift_days = _select_drift_days(days_table, start, end, limits).join(
        window_df.select(*GAUGE_DAY_KEYS, "due"), GAUGE_DAY_KEYS, "left"
    )
    return (
        flow_anomalies(drift_days, "due", limits)
        .join(
            quality_signals(check_results, "previous_date AS obs_date"), GAUGE_DAY_KEYS
        )
        .join(
            compute_daily_drift(drift_days, "due", limits).withColumnRenamed(
                "as_of", "obs_date"
            ),
            GAUGE_DAY_KEYS,
            "left",
        )
    )


def _select_drift_days(
    days_table: Table, start: date, end: date, limits: MonitorLimits
) -> DataFrame:
    """Select complete days in the drift windows ending from ``start`` to ``end`` and in their seasonal references."""
    window_start = start - timedelta(limits.drift_window_days)
    years = limits.reference_years
    # An extra day of padding covers windows that start or end on the last day of a leap year.
    is_reference = in_seasonal_reference(
        "obs_date",
        *map(date_literal, (window_start, end)),
        limits.reference_pad_days + 1,
        years,
    )
    history = days_table.read(
        window_start - timedelta(366 * years) if years else None, end
    )
    return history.filter(
        f"complete AND ({in_date_range('obs_date', window_start, None)} OR {is_reference})"
    )
