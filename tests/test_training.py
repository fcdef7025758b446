"""Tests for fitting, backtesting and retraining with gated promotion. Models are evaluated on held-out rows."""

from dataclasses import replace
from datetime import date, time

import numpy as np
import pandas as pd
import pytest

from gaugecast.config import TreeSettings
from gaugecast.queries.registry_sql import CHAMPION_STATES


def rolling_pi(scores: pd.DataFrame, window_size: int) -> pd.Series:
    model_sq_error, baseline_sq_error = (
        (scores[name] - scores.actual) ** 2 for name in ("prediction", "persistence")
    )
    return (
        1
        - model_sq_error.rolling(window_size).sum()
        / baseline_sq_error.rolling(window_size).sum()
    )


def test_rejects_out_of_range_hyperparameters():
    with pytest.raises(ValueError, match="out of range"):
        replace(TreeSettings(), subsample=0.0)
