"""DuckDB SQL for the reports on past hyperparameter searches."""

from gaugecast.queries.inputs_sql import finite

_SCORED_TRIALS = """
SELECT *, CASE WHEN len(fold_rmse) = 5 AND len(list_filter(fold_rmse, lambda error: isfinite(error))) = 5
    THEN round(list_avg(fold_rmse), 9) END AS cv_rmse
FROM tuning_trials
"""

SEARCH_CONVERGENCE = f"""
SELECT run_id, trial_no, cv_rmse, min(cv_rmse) OVER (PARTITION BY run_id ORDER BY trial_no) AS best_so_far,
    CASE WHEN cv_rmse IS NOT NULL
        THEN row_number() OVER (PARTITION BY run_id ORDER BY cv_rmse NULLS LAST, trial_no)::INT END AS trial_rank
FROM ({_SCORED_TRIALS})
"""

SEARCH_COMPARISON = f"""
WITH searches AS (
    SELECT run_id, count(*) AS trials, min(cv_rmse) AS best_cv_rmse,
        first(trial_no ORDER BY cv_rmse, trial_no) FILTER (cv_rmse IS NOT NULL) AS best_trial_no
    FROM ({_SCORED_TRIALS}) GROUP BY ALL
)
SELECT run_id, gauge_id, tuning_method, coalesce(trials, 0) AS n_trials, best_cv_rmse, best_trial_no,
    best_cv_rmse / trials AS efficiency,
    {", ".join(f"{finite(column)} AS {column}" for column in ("duration_s", "test_rmse", "test_nse", "test_pi"))}
FROM training_runs LEFT JOIN searches USING (run_id) WHERE experiment = 'tuning'
"""

BEST_SETTINGS = f"""
SELECT trials.gauge_id, run_id, trial_no, tuning_method, cv_rmse AS best_cv_rmse, {finite("test_rmse")} AS test_rmse,
    max_depth, min_child_weight, subsample, colsample_bytree, reg_lambda, learning_rate, n_estimators
FROM ({_SCORED_TRIALS}) trials LEFT JOIN training_runs USING (run_id) WHERE cv_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trials.gauge_id ORDER BY cv_rmse, trial_id) = 1
"""
