"""Tests for forecast skill, the decision rule, the promotion gate and rollback."""

from math import inf, nan

import pytest
from gaugecast.operators.registry import with_promotion_verdict
from gaugecast.operators.skill import get_current_scores, rolling_skill, skill_by_key
from tests import builders as make
from tests.builders import collect_by_gauge


def test_pi_is_one_for_perfect_model_zero_for_persistence_and_not_inflated_by_nans(
    workspace,
):
    scores_with_nans = make.scores(4, 100, 0.4)
    for score in scores_with_nans[:80]:
        score["prediction"] = nan
    constant_scores = make.scores(5, 9, 0.1, actual=1.0, persistence=1.0)
    log = (
        make.scores(1, 9, 0.0)
        + make.scores(2, 9, 0.2)
        + make.scores(3, 9, 0.4)
        + scores_with_nans
        + constant_scores
    )
    skill = collect_by_gauge(
        skill_by_key(
            get_current_scores(workspace(prediction_log=log).input("prediction_log"))
        )
    )
    assert [skill[gauge].pi for gauge in range(1, 6)] == pytest.approx(
        [1, 0, -3, -3, None], abs=1e-9
    )


@pytest.mark.parametrize("rows", [1, 7, 10, 45])
def test_rolling_pi_is_null_until_window_is_full(workspace, rows):
    scores_df = get_current_scores(
        workspace(prediction_log=make.scores(1, 50, 0.1)).input("prediction_log")
    )
    actual = [
        row.pi for row in rolling_skill(scores_df, rows).orderBy("obs_date").collect()
    ]
    assert actual == pytest.approx([None] * (rows - 1) + [0.75] * (51 - rows))


def test_promotion_verdicts(spark):
    cases = [
        ("pi", 0.40, 1, 0.30, "beats", True),
        ("pi", 0.30, 1, 0.30, "beats", True),
        ("pi", 0.28, 1, 0.30, "within_tolerance", True),
        ("pi", 0.279, 1, 0.30, "loses", False),
        ("rmse", 0.20, 1, 0.30, "beats", True),
        ("rmse", 0.32, 1, 0.30, "within_tolerance", True),
        ("mae", 0.40, 1, 0.30, "loses", False),
        ("pi", -5.0, None, None, "no_champion", True),
        ("pi", -5.0, 1, nan, "champion_unmeasurable", True),
        ("pi", None, None, None, "candidate_unmeasurable", False),
        ("nse", inf, 1, 0.30, "candidate_unmeasurable", False),
    ]
    schema = "metric STRING, candidate_score DOUBLE, champion_version INT, champion_score DOUBLE"
    for row in with_promotion_verdict(
        spark.createDataFrame(cases, f"{schema}, expected STRING, passes BOOLEAN")
    ).collect():
        assert (row.verdict, row.promote) == (row.expected, row.passes)
        assert row.reason
