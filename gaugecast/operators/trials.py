"""Reports on the logged trials of past hyperparameter searches."""

from pyspark.sql import DataFrame

from gaugecast.config import DEFAULTS
from gaugecast.functions.numbers import finite_or_null, magnitude_bucket, round9
from gaugecast.relational import (
    GAUGE_KEYS,
    aggregate,
    derive_columns,
    project,
    top_n_per_key,
    with_running_aggregates,
)

SETTING_COLUMNS = (
    "max_depth",
    "min_child_weight",
    "subsample",
    "colsample_bytree",
    "reg_lambda",
    "learning_rate",
    "n_estimators",
)
TRIALS_PER_BLOCK = 65_536


def with_cv_rmse(trials: DataFrame, n_folds: int = DEFAULTS.split.folds) -> DataFrame:
    """Add ``cv_rmse``, each trial's mean RMSE across folds. It is null unless every fold has a finite RMSE."""
    merge_fn = f"(total, error) -> total + {finite_or_null('error')}"
    finish_fn = f"total -> {round9(f'total / {n_folds}')}"
    mean_expr = f"aggregate(fold_rmse, 0D, {merge_fn}, {finish_fn})"
    return derive_columns(
        trials, cv_rmse=f"if(array_size(fold_rmse) = {n_folds}, {mean_expr}, NULL)"
    )


def search_convergence(scored_trials: DataFrame) -> DataFrame:
    """Return each trial's rank within its search and the running minimum of ``cv_rmse`` up to that trial."""
    running_best = with_running_aggregates(
        scored_trials.select("run_id", "trial_id", "trial_no", "cv_rmse"),
        best_so_far=("min", "cv_rmse"),
        keys=["run_id"],
        order="trial_no",
        block=f"trial_no div {TRIALS_PER_BLOCK}",
    )
    ranks = with_running_aggregates(
        scored_trials.filter("cv_rmse IS NOT NULL"),
        trial_rank=("sum", "1"),
        keys=["run_id"],
        order="cv_rmse, trial_no, trial_id",
        block=magnitude_bucket("cv_rmse"),
    )
    return running_best.join(
        project(ranks, "trial_id", trial_rank="int(trial_rank)"), "trial_id", "left"
    ).drop("trial_id")


def compare_tuning_methods(scored_trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per search with its trial count, best score, duration and the best trial's test metrics."""
    best_trial_expr = (
        "min(struct(cv_rmse, trial_no)) FILTER (WHERE cv_rmse IS NOT NULL)"
    )
    searches = aggregate(
        scored_trials, ["run_id"], trials="count(*)", best=best_trial_expr
    )
    return project(
        runs.filter("experiment = 'tuning'").join(searches, "run_id", "left"),
        "run_id",
        "gauge_id",
        "tuning_method",
        n_trials="coalesce(trials, 0)",
        best_cv_rmse="best.cv_rmse",
        best_trial_no="best.trial_no",
        efficiency="best.cv_rmse / trials",
        **{
            column: finite_or_null(column)
            for column in ("duration_s", "test_rmse", "test_nse", "test_pi")
        },
    )


def select_best_settings(scored_trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each gauge's best trial across all searches. Test metrics are reported but never used for selection."""
    best_trials = top_n_per_key(
        scored_trials.filter("cv_rmse IS NOT NULL"), GAUGE_KEYS, "cv_rmse, trial_id", 1
    )
    searches = project(
        runs, "run_id", "tuning_method", test_rmse=finite_or_null("test_rmse")
    )
    return best_trials.join(searches, "run_id", "left").selectExpr(
        "gauge_id",
        "run_id",
        "trial_no",
        "tuning_method",
        "cv_rmse AS best_cv_rmse",
        "test_rmse",
        *SETTING_COLUMNS,
    )
