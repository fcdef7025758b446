"""Model registry operators: champion lookup, promotion, rollback and the promotion gate."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import DEFAULTS, MonitorLimits
from gaugecast.functions.dates import age_in_days, timestamp_literal, utc_date, utc_hour
from gaugecast.functions.labels import first_matching_label, explode_rows
from gaugecast.functions.numbers import double_literal, finite_or_null, round9
from gaugecast.functions.skill import LOWER_IS_BETTER, METRICS
from gaugecast.functions.windows import GAUGE_WINDOW_SPEC
from gaugecast.relational import (
    GAUGE_KEYS,
    aggregate,
    derive_columns,
    project,
    salted_join,
    top_n_per_key,
    with_running_aggregates,
)

GAUGE_VERSION_KEYS = ["gauge_id", "model_version"]
HOLDOUT_METRICS_STRUCT = f"struct(model_version, run_id, n_test, {', '.join(METRICS)})"
HISTORY_LENGTH = 10
# Hours from the start of an observation day until its forecast is issued, at 06:00 UTC the next day.
FORECAST_DELAY_HOURS = 30


def get_serving_versions(moves: DataFrame) -> DataFrame:
    """Return the version set by each gauge's latest champion move, whether a promotion or a rollback."""
    return aggregate(moves, GAUGE_KEYS, model_version="max_by(model_version, move_id)")


def champions(versions: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the registry row of each gauge's serving version."""
    return lookup_models(versions, get_serving_versions(moves))


def lookup_models(versions: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the registry row of each gauge's requested version, keeping the latest run if there are duplicates."""
    return top_n_per_key(
        versions.join(requested, GAUGE_VERSION_KEYS, "left_semi"),
        GAUGE_KEYS,
        "run_id DESC",
        1,
    )


def find_unregistered_versions(requested: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the requested versions that are missing from the registry."""
    return (
        requested.select(*GAUGE_VERSION_KEYS)
        .distinct()
        .join(versions, GAUGE_VERSION_KEYS, "left_anti")
    )


def with_served_version(daily_rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``served``: the champion version when each day's forecast was due, or null if there was none.

    This is an as-of join. Moves are deduplicated per effective date, unioned with the daily rows and forward-filled,
    which avoids joining every move to every day.
    """
    effective_date = utc_date(
        f"moved_at - INTERVAL {FORECAST_DELAY_HOURS - 24} HOURS - INTERVAL 1 MICROSECOND"
    )
    daily_moves = aggregate(
        moves,
        ["gauge_id", f"{effective_date} AS obs_date"],
        move="max(struct(move_id, model_version))",
    )
    timeline = derive_columns(
        daily_rows.unionByName(daily_moves, allowMissingColumns=True),
        in_force=f"max(move) OVER ({GAUGE_WINDOW_SPEC})",
    )
    return project(
        timeline.filter("move IS NULL"),
        *daily_rows.columns,
        served="in_force.model_version",
    )


def champion_ages(
    serving_models: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Return each champion's age in days since training started; null (not zero) if the run or its start is unknown."""
    champion_runs = serving_models.select(*GAUGE_VERSION_KEYS, "run_id").join(
        runs.select("run_id", "started_at"), "run_id", "left"
    )
    return project(
        champion_runs,
        *GAUGE_VERSION_KEYS,
        "run_id",
        model_age_days=age_in_days("started_at", timestamp_literal(now)),
    )


def champion_states(
    gauges: DataFrame,
    versions: DataFrame,
    moves: DataFrame,
    runs: DataFrame,
    now: datetime,
    limits: MonitorLimits = DEFAULTS.monitor,
) -> DataFrame:
    """Return each known gauge's champion, if any, and whether it is due for retraining based on age alone."""
    known_gauges = gauges.select("gauge_id").union(moves.select("gauge_id")).distinct()
    state_conditions = {
        "no_champion": "run_id IS NULL",
        "age_unknown": "model_age_days IS NULL",
        "stale": f"model_age_days > {double_literal(limits.max_model_age_days)}",
    }
    ages = champion_ages(champions(versions, moves), runs, now)
    return derive_columns(
        known_gauges.join(ages, GAUGE_KEYS, "left"),
        model_state=first_matching_label(state_conditions, "fresh"),
    )


def _select_serving_version(moves: DataFrame) -> DataFrame:
    return project(get_serving_versions(moves), "gauge_id", serving="model_version")


def _with_serving_version(df: DataFrame, moves: DataFrame) -> DataFrame:
    return df.join(_select_serving_version(moves), GAUGE_KEYS, "left")


def version_history(
    versions: DataFrame,
    moves: DataFrame,
    runs: DataFrame,
    max_versions: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return each gauge's latest versions with their originally recorded metrics and promotion verdicts."""
    latest_versions = top_n_per_key(
        versions.select(*GAUGE_VERSION_KEYS, "run_id"),
        GAUGE_KEYS,
        "model_version DESC, run_id DESC",
        max_versions,
    )
    return project(
        _with_serving_version(latest_versions, moves).join(
            runs.drop("gauge_id"), "run_id", "left"
        ),
        *GAUGE_VERSION_KEYS,
        is_champion="model_version <=> serving",
        run_prefix="left(run_id, 8)",
        test_pi=finite_or_null("test_pi"),
        test_rmse=finite_or_null("test_rmse"),
        promoted="promoted",
        promotion_reason="promotion_reason",
    )


def rollback_targets(
    versions: DataFrame, moves: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each gauge's rollback target: the highest version below the serving one that passed the promotion gate.

    Decrementing the version could deploy a rejected candidate, and without the upper bound a second rollback would
    restore the version that was just rolled back.
    """
    versions_with_serving = salted_join(
        versions.select(*GAUGE_VERSION_KEYS, "run_id"),
        _select_serving_version(moves),
        GAUGE_KEYS,
        "model_version",
        "left",
    )
    verdicts = versions_with_serving.join(
        runs.select("run_id", "promoted"), "run_id", "left"
    )
    is_eligible = "promoted = 'true' AND (serving IS NULL OR model_version < serving)"
    targets = aggregate(
        verdicts,
        GAUGE_KEYS,
        from_version="max(serving)",
        to_version=f"max(model_version) FILTER (WHERE {is_eligible})",
    )
    return derive_columns(
        targets,
        rolled_back="to_version IS NOT NULL",
        serving_version="coalesce(to_version, from_version)",
    )


def promotion_targets(
    requested: DataFrame, versions: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return the outcome that promoting each gauge's requested version would have, ignoring metrics and past verdicts."""
    unregistered = derive_columns(
        find_unregistered_versions(requested, versions), unknown="true"
    )
    outcome_expr = first_matching_label(
        {"unregistered": "unknown", "already_serving": "model_version = serving"},
        "promoted",
    )
    return project(
        derive_columns(
            _with_serving_version(
                requested.join(unregistered, GAUGE_VERSION_KEYS, "left"), moves
            ),
            outcome=outcome_expr,
        ),
        *(
            "gauge_id",
            "serving AS from_version",
            "model_version AS named_version",
            "outcome",
        ),
        serving_version="if(outcome = 'promoted', model_version, serving)",
    )


def unimported_moves(delivered_moves: DataFrame, move_log: DataFrame) -> DataFrame:
    """Return the delivered moves above each gauge's import watermark, with ids offset to exceed all ids in the log."""
    watermarks = aggregate(move_log, GAUGE_KEYS, last_imported="max(delivered_id)")
    pending_moves = salted_join(
        delivered_moves, watermarks, GAUGE_KEYS, "move_id", "left"
    ).filter("(move_id <= last_imported) IS NOT TRUE")
    id_offset = (
        move_log.selectExpr("max(move_id) + 1").scalar()
        - pending_moves.selectExpr("min(move_id)").scalar()
    )
    id_columns = {
        "delivered_id": F.col("move_id"),
        "move_id": F.col("move_id") + F.greatest(id_offset, F.lit(0)),
    }
    return pending_moves.withColumns(id_columns).select(move_log.columns)


def build_champion_moves(
    targets: DataFrame, moves: DataFrame, now: datetime
) -> DataFrame:
    """Build moves that make the target versions champions. Ids are unique and exceed existing ones, but may have gaps."""
    last_id = moves.selectExpr("coalesce(max(move_id), 0)").first()[0]
    move_id_expr = f"{last_id}L + 1 + monotonically_increasing_id() AS move_id"
    return project(
        targets, move_id_expr, *GAUGE_VERSION_KEYS, moved_at=timestamp_literal(now)
    )


def with_promotion_verdict(
    comparisons: DataFrame, tolerance: float = DEFAULTS.promotion.tolerance
) -> DataFrame:
    """Apply the promotion gate to rows of ``metric``, ``candidate_score``, ``champion_version`` and ``champion_score``.

    Adds ``margin``, ``verdict``, ``promote`` and ``reason``. A candidate without a finite score is always rejected.
    A candidate with a finite score is accepted whenever there is no champion score to compare against.
    """
    score_diff = "candidate_score - champion_score"
    verdict_conditions = {
        "candidate_unmeasurable": f"{finite_or_null('candidate_score')} IS NULL",
        "no_champion": "champion_version IS NULL",
        "champion_unmeasurable": f"{finite_or_null('champion_score')} IS NULL",
        "beats": f"{round9('margin')} >= 0",
        "within_tolerance": f"{round9('margin')} >= {double_literal(-tolerance)}",
    }
    margins = derive_columns(
        comparisons,
        margin=f"if(metric IN {LOWER_IS_BETTER}, 0 - ({score_diff}), {score_diff})",
    )
    score_summary = "format_string(': %s %.4f against %.4f', metric, candidate_score, champion_score)"
    return derive_columns(
        derive_columns(
            margins, verdict=first_matching_label(verdict_conditions, "loses")
        ),
        promote="verdict NOT IN ('candidate_unmeasurable', 'loses')",
        reason=f"replace(verdict, '_', ' ') || if(margin IS NULL, '', {score_summary} || ', tolerance {tolerance:g}')",
    )


def pair_candidate_champion_metrics(
    metrics: DataFrame, is_candidate: str, is_champion: str
) -> DataFrame:
    """Return one row per gauge with both models' holdout metrics in the ``candidate`` and ``champion`` structs."""
    return aggregate(
        metrics,
        GAUGE_KEYS,
        candidate=f"max({HOLDOUT_METRICS_STRUCT}) FILTER (WHERE {is_candidate})",
        champion=f"max({HOLDOUT_METRICS_STRUCT}) FILTER (WHERE {is_champion})",
    )


def select_candidates_and_champions(versions: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the registry rows of the latest and serving versions for gauges where the two differ."""
    latest_and_serving = _with_serving_version(
        aggregate(versions, GAUGE_KEYS, newest="max(model_version)"), moves
    )
    gauges_with_candidate = latest_and_serving.filter("newest IS DISTINCT FROM serving")
    version_keys = project(
        gauges_with_candidate,
        "gauge_id",
        model_version="explode(array(newest, serving))",
    )
    return versions.join(version_keys, GAUGE_VERSION_KEYS, "left_semi")


def evaluate_gate_by_metric(
    model_metrics: DataFrame, tolerance: float = DEFAULTS.promotion.tolerance
) -> DataFrame:
    """Evaluate the promotion gate for each gauge's latest version on each of the four metrics."""
    flagged_metrics = derive_columns(
        model_metrics,
        is_newest="model_version = max(model_version) OVER (PARTITION BY gauge_id)",
    )
    metric_rows = (
        {
            "metric": f"'{metric}'",
            "candidate_version": "candidate.model_version",
            "champion_version": "champion.model_version",
            "candidate_score": f"candidate.{metric}",
            "champion_score": f"champion.{metric}",
        }
        for metric in METRICS
    )
    comparisons = pair_candidate_champion_metrics(
        flagged_metrics, "is_newest", "NOT is_newest"
    ).selectExpr("gauge_id", explode_rows(*metric_rows))
    return with_promotion_verdict(comparisons, tolerance)
