"""Streaming jobs for logged forecasts."""

from pyspark.sql import DataFrame

from gaugecast.functions.numbers import double_literal, finite_or_null
from gaugecast.operators.skill import clean_scores, latest_window_aggregates
from gaugecast.operators.spans import prune_to_latest_days
from gaugecast.plans.workspace import Workspace
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    latest_per_key,
    project,
    top_n_per_key,
)
from gaugecast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_input_stream,
    run_stream,
)
from gaugecast.streaming.tails import compute_updated_tails, tail_entry_expr


def stream_settled_forecasts(
    ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update ``settled_forecasts``, matching each day's latest forecast to the next day's latest observed flow.

    A stream-stream join would retain and pair every revision from both sides. Instead, both streams are keyed by
    forecast origin date, unioned and aggregated, which limits state to one small row per gauge and date.
    """
    settled_table = ws.table("settled_forecasts")
    outcomes = project(
        read_input_stream(ws, "daily_readings", pace),
        "gauge_id",
        "reading_id",
        obs_date="date_sub(obs_date, 1)",
        outcome=f"log1p({finite_or_null('flow_cfs')})",
    )
    scores = clean_scores(read_input_stream(ws, "prediction_log", pace), "run_id")
    latest_per_day = aggregate(
        scores.unionByName(outcomes, allowMissingColumns=True),
        GAUGE_DAY_KEYS,
        run_id="max_by(run_id, score_id)",
        prediction="max_by(prediction, score_id)",
        settled_actual="max_by(outcome, reading_id)",
    )
    forecasts = derive_columns(
        latest_per_day.filter("run_id IS NOT NULL"),
        error="prediction - settled_actual",
        settled="settled_actual IS NOT NULL",
    )
    run_stream(ws, "settlements", forecasts, settled_table.upsert, pace, stateful=True)
    return settled_table.read()


def stream_retrain_triggers(
    ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update ``retrain_triggers`` with each gauge's latest rolling PI and retraining flag."""
    triggers_table = ws.table("retrain_triggers")
    limits = ws.config.monitor

    def select_latest(scores: DataFrame) -> DataFrame:
        return top_n_per_key(
            latest_per_key(scores, GAUGE_DAY_KEYS, "score_id"),
            GAUGE_KEYS,
            "obs_date DESC",
            limits.pi_window_rows,
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        agg_exprs = latest_window_aggregates(limits.pi_window_rows) | {
            "tail": f"collect_list({tail_entry_expr(batch)})"
        }
        tails = compute_updated_tails(
            triggers_table,
            prune_to_latest_days(batch, limits.pi_window_rows),
            select_latest,
        )
        metrics = aggregate(tails, GAUGE_KEYS, **agg_exprs)
        triggers_table.upsert(
            derive_columns(
                metrics, retrain=f"(pi < {double_literal(limits.pi_threshold)}) IS TRUE"
            ),
            tag,
        )

    run_stream(
        ws,
        "skill",
        clean_scores(read_input_stream(ws, "prediction_log", pace)),
        process_batch,
        pace,
    )
    return triggers_table.read().drop("tail")
