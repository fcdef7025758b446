"""Streaming jobs for monitoring signals and forecast requests."""

from pyspark.sql import DataFrame

from gaugecast.operators.decisions import decide
from gaugecast.operators.requests import hourly_outcomes
from gaugecast.plans.forecast import record_answers
from gaugecast.plans.monitor import log_decisions
from gaugecast.plans.workspace import Workspace
from gaugecast.relational import GAUGE_KEYS, aggregate, top_n_per_key
from gaugecast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_input_stream,
    run_stream,
)
from gaugecast.streaming.tails import compute_updated_tails, tail_entry_expr

MAX_RECENT_ALERTS = 8
_ALERT_COLUMNS = (
    "pass_id",
    "as_of",
    "status",
    "action",
    "pi",
    "drift_share",
    "model_age_days",
    "rows_scored",
)


def stream_decisions(ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
    """Log a decision for each incoming monitoring pass and keep each gauge's latest decisions in ``recent_alerts``."""
    recent_table = ws.table("recent_alerts")

    def select_latest(decisions: DataFrame) -> DataFrame:
        return top_n_per_key(
            decisions, GAUGE_KEYS, "logged_at DESC, pass_id DESC", MAX_RECENT_ALERTS
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        logged_by_batch_job = ws.table("alerts").read().filter("origin = 'decide'")
        log_decisions(
            ws, batch.join(logged_by_batch_job, "pass_id", "left_anti"), "stream", tag
        )
        decisions = decide(batch, ws.config.monitor).selectExpr(
            "gauge_id", "logged_at", *_ALERT_COLUMNS
        )
        tail_expr = f"sort_array(collect_list({tail_entry_expr(decisions)}), false)"
        recent_table.upsert(
            aggregate(
                compute_updated_tails(recent_table, decisions, select_latest),
                GAUGE_KEYS,
                tail=tail_expr,
            ),
            tag,
        )

    signals = read_input_stream(ws, "monitor_signals", pace).dropDuplicates(["pass_id"])
    run_stream(ws, "signals", signals, process_batch, pace, stateful=True)
    exploded = recent_table.read().selectExpr(
        "gauge_id", "posexplode(tail) AS (place, alert)"
    )
    return exploded.selectExpr(
        "gauge_id",
        "place + 1 AS recency",
        *(f"alert.{column}" for column in _ALERT_COLUMNS),
    )


def serve_requests(ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
    """Serve incoming requests with the current champion models and update hourly counts in ``request_outcomes``."""
    outcomes_table = ws.table("request_outcomes")

    def process_batch(batch: DataFrame, tag: str) -> None:
        counts = hourly_outcomes(record_answers(ws, batch, tag))
        if outcomes_table.exists():
            combined = counts.unionByName(
                outcomes_table.read().join(counts, "hour_start", "left_semi")
            )
            counts = aggregate(
                combined,
                ["hour_start"],
                **{column: f"sum({column})" for column in counts.columns[1:]},
            )
        outcomes_table.upsert(counts, tag)

    requests = read_input_stream(ws, "forecast_requests", pace).dropDuplicates(
        ["request_id"]
    )
    run_stream(ws, "requests", requests, process_batch, pace, stateful=True)
    return outcomes_table.read()
