"""Forecast skill metrics, measured against actual flows and the persistence baseline ("tomorrow equals today")."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugecast.config import DEFAULTS
from gaugecast.functions.labels import explode_rows
from gaugecast.functions.numbers import clip, double_literal, finite_or_null
from gaugecast.functions.rolling import RollingStatistics
from gaugecast.functions.skill import (
    METRICS,
    SE_MODEL,
    SE_PERSISTENCE,
    STRICT_METRICS,
    IS_SCORABLE,
)
from gaugecast.functions.windows import (
    GAUGE_WINDOW_SPEC,
    OVER_GAUGE_BY_DATE,
    OVER_CUMULATIVE,
)
from gaugecast.operators.readings import (
    IS_ESTIMATED,
    IS_PROVISIONAL,
    get_latest_deliveries,
)
from gaugecast.operators.scoring import SCORE_ERRORS
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    latest_per_key,
    project,
    project_rolling,
    top_n_per_key,
)

SCORE_VALUE_COLUMNS = ("prediction", "actual", "persistence")
CALIBRATION_WINDOWS = (30, 60, 90)


def clean_scores(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the logged scores and any extra columns, replacing non-finite score values with null."""
    return project(
        score_log,
        *GAUGE_DAY_KEYS,
        "score_id",
        *extra_columns,
        **{column: finite_or_null(column) for column in SCORE_VALUE_COLUMNS},
    )


def get_current_scores(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest score for each gauge and day, with its error columns."""
    return derive_columns(
        latest_per_key(
            clean_scores(score_log, *extra_columns), GAUGE_DAY_KEYS, "score_id"
        ),
        **SCORE_ERRORS,
    )


def run_metrics(score_log: DataFrame) -> DataFrame:
    """Compute each model run's metrics over its scored days that have actual and persistence values."""
    latest_scores = latest_per_key(
        clean_scores(score_log, "run_id"), [*GAUGE_DAY_KEYS, "run_id"], "score_id"
    )
    return aggregate(
        latest_scores.filter("actual IS NOT NULL AND persistence IS NOT NULL"),
        ["gauge_id", "run_id"],
        n_rows="count(*)",
        n_unusable="count_if(prediction IS NULL)",
        **STRICT_METRICS,
    )


def persistence_metrics(readings: DataFrame) -> DataFrame:
    """Compute metrics for the persistence baseline, which predicts that the next reading equals the current one."""
    pairs = project(
        readings,
        "gauge_id",
        prediction="log1p(flow_cfs)",
        actual=f"log1p(lead(flow_cfs) {OVER_GAUGE_BY_DATE})",
    )
    metrics = {name: METRICS[name] for name in ("rmse", "mae", "nse")}
    return aggregate(
        pairs.filter("prediction IS NOT NULL AND actual IS NOT NULL"),
        GAUGE_KEYS,
        n_pairs="count(*)",
        **metrics,
    )


def skill_by_key(scores: DataFrame, keys: Sequence[str] = GAUGE_KEYS) -> DataFrame:
    """Compute NSE and PI per key. Days missing any score value are excluded for both the model and the baseline."""
    masked_scores = derive_columns(
        scores,
        **{
            column: f"if({IS_SCORABLE}, {column}, NULL)"
            for column in SCORE_VALUE_COLUMNS
        },
    )
    skill = aggregate(
        masked_scores,
        keys,
        n_scored="count(*)",
        n_usable="count(actual)",
        nse=METRICS["nse"],
        pi=METRICS["pi"],
    )
    return derive_columns(skill, nse_misleads="coalesce(nse > 0 AND pi < 0, false)")


def monthly_skill(scores: DataFrame) -> DataFrame:
    """Compute NSE and PI per gauge and calendar month."""
    return skill_by_key(scores, ["gauge_id", "trunc(obs_date, 'month') AS month_start"])


def provenance_skill(scores: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute RMSE and PI per gauge, split by the estimated (or ice-affected) and provisional flags."""
    flags = {"estimated": IS_ESTIMATED, "provisional": IS_PROVISIONAL}
    readings = get_latest_deliveries(derive_columns(loads, **flags), *flags)
    return aggregate(
        scores.filter(IS_SCORABLE).join(readings, GAUGE_DAY_KEYS),
        ["gauge_id", *flags],
        n_days="count(*)",
        rmse=METRICS["rmse"],
        pi=METRICS["pi"],
    )


def with_rolling_pi(scores: DataFrame, **window_sizes: int) -> DataFrame:
    """Add a per-gauge rolling PI column for each ``name=window_rows`` argument.

    PI is a ratio of sums, since a mean of daily ratios would be dominated by days with near-zero persistence
    error. It is null unless the window is full and every score in it is valid.
    """
    rolling = RollingStatistics(GAUGE_WINDOW_SPEC, block=10)
    pi_exprs = {
        name: f"1 - try_divide({rolling.total(SE_MODEL, window_rows)}, {rolling.total(SE_PERSISTENCE, window_rows)})"
        for name, window_rows in window_sizes.items()
    }
    return project_rolling(scores, rolling, *scores.columns, **pi_exprs)


def rolling_skill(
    scores: DataFrame, window_rows: int = DEFAULTS.monitor.pi_window_rows
) -> DataFrame:
    """Compute ``pi`` for each gauge and day over the trailing ``window_rows`` scores."""
    return with_rolling_pi(scores, pi=window_rows).select(*GAUGE_DAY_KEYS, "pi")


def latest_window_aggregates(window_rows: int) -> dict[str, str]:
    """Return aggregate expressions for a gauge's latest ``window_rows`` scores, or all of them if it has fewer."""
    return {
        "as_of": "max(obs_date)",
        "window_start": "min(obs_date)",
        "n_rows": "count(*)",
        "pi": f"if(count_if({IS_SCORABLE}) = {window_rows}, {METRICS['pi']}, NULL)",
    }


def latest_skill(
    scores: DataFrame, window_rows: int = DEFAULTS.monitor.pi_window_rows
) -> DataFrame:
    """Return the rolling ``pi`` as of each gauge's latest score. A null never falls back to an older value."""
    return aggregate(
        top_n_per_key(scores, GAUGE_KEYS, "obs_date DESC", window_rows),
        GAUGE_KEYS,
        **latest_window_aggregates(window_rows),
    )


def false_alarm_rates(
    scores: DataFrame,
    window_sizes: Sequence[int] = CALIBRATION_WINDOWS,
    quantile: float = 0.01,
) -> DataFrame:
    """Compute how often the rolling PI is negative for each window size, and suggest a quantile-based threshold.

    Uses the same sliding windows as the alarm, because tumbling windows would understate the rate.
    """
    wide_df = with_rolling_pi(scores, **{f"pi_{size}": size for size in window_sizes})
    # Compute the previous non-null PI before unpivoting so that all window sizes share one sort.
    wide_df = derive_columns(
        wide_df,
        **{
            f"before_{size}": f"lag(pi_{size}) IGNORE NULLS {OVER_GAUGE_BY_DATE}"
            for size in window_sizes
        },
    )
    row_exprs = (
        {"window_rows": f"{size}", "pi": f"pi_{size}", "before": f"before_{size}"}
        for size in window_sizes
    )
    stats = aggregate(
        wide_df.selectExpr("gauge_id", explode_rows(*row_exprs)).filter(
            "pi IS NOT NULL"
        ),
        ["gauge_id", "window_rows"],
        n_windows="count(*)",
        quantiles=f"percentile(pi, array(0.5D, 0D, 0.01D, 0.05D, {double_literal(quantile)}))",
        share_below_zero="count_if(pi < 0) / count(*)",
        episodes_below_zero="count_if(pi < 0 AND coalesce(before, 0) >= 0)",
    )
    return stats.selectExpr(
        "gauge_id",
        "window_rows",
        "n_windows",
        *(
            f"quantiles[{index}] AS {name}"
            for index, name in enumerate(("median_pi", "min_pi", "p01", "p05"))
        ),
        "share_below_zero",
        "episodes_below_zero",
        f"{clip('quantiles[4]', -1, 0)} AS suggested_threshold",
    )


def breach_episodes(
    rolling_pi: DataFrame, threshold: float = DEFAULTS.monitor.pi_threshold
) -> DataFrame:
    """Group consecutive rows with ``pi`` below the threshold into episodes. Nulls neither end nor extend an episode."""
    non_null_pi = derive_columns(
        rolling_pi.filter("pi IS NOT NULL"),
        healthy_before=f"count_if(pi >= {double_literal(threshold)}) {OVER_CUMULATIVE}",
        is_last=f"lead(obs_date) {OVER_GAUGE_BY_DATE} IS NULL",
    )
    episodes = aggregate(
        non_null_pi.filter(f"pi < {double_literal(threshold)}"),
        ["gauge_id", "healthy_before"],
        start_date="min(obs_date)",
        end_date="max(obs_date)",
        n_rows="count(*)",
        worst_pi="min(pi)",
        ongoing="bool_or(is_last)",
    )
    is_longest = "row_number() OVER (PARTITION BY gauge_id ORDER BY n_rows DESC, start_date) = 1 AS is_longest"
    return episodes.selectExpr(
        "gauge_id",
        "start_date",
        "end_date",
        "n_rows",
        "worst_pi",
        is_longest,
        "ongoing",
    )
