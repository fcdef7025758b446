"""Tests for predictors, the feature table and dataset splits."""

import numpy as np
import pandas as pd
import pytest
from gaugecast.operators.features import (
    TARGET,
    predictor_names,
    with_predictors,
)
from gaugecast.plans.workspace import Workspace
from tests import builders as make


def test_rolling_predictors_match_recomputation_after_extreme_outlier(workspace):
    rows = make.gauge_readings(1, 130)
    rows[20]["flow_cfs"], rows[70]["flow_cfs"] = 1e15, None
    ws = workspace(daily_readings=rows + make.gauge_readings(2, 50))
    actual = (
        with_predictors(ws.readings())
        .where("gauge_id = 1")
        .orderBy("obs_date")
        .toPandas()
    )
    flow = pd.DataFrame(rows).flow_cfs
    statistics = {
        "mean": np.mean,
        "std": lambda window: np.std(window, ddof=1),
        "min": np.min,
        "max": np.max,
    }
    for days in (3, 7, 14, 30):
        np.testing.assert_array_equal(actual[f"flow_lag_{days}"], flow.shift(days))
        for name, statistic in statistics.items():
            expected = flow.rolling(days).apply(statistic)
            np.testing.assert_allclose(
                actual[f"flow_roll_{name}_{days}d"], expected, rtol=1e-12
            )
    np.testing.assert_allclose(actual[TARGET], np.log1p(flow.shift(-1)))


@pytest.mark.parametrize(
    ("memory", "n_predictors"), [(0, 10), (2, 14), (7, 31), (20, 39), (30, 48)]
)
def test_ready_flag_marks_rows_without_null_predictors(
    spark, network, memory, n_predictors
):
    names = predictor_names(memory)
    features = with_predictors(
        Workspace.scratch(spark, network).readings(), memory
    ).toPandas()
    assert len(names) == n_predictors
    assert (features.ready == features[names].notna().all(axis=1)).all()
    assert (features.complete == features[[*names, TARGET]].notna().all(axis=1)).all()
