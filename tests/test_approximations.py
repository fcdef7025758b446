"""Tests that approximate and sampled results stay within their stated error bounds."""

import random

import numpy as np
import pytest

from gaugecast.operators.exploration import NETWORK_QUANTILES
from gaugecast.queries.drift import approx_network_drift, psi_null_test
from gaugecast.queries.drift_sql import SEASONAL_SIDES
from gaugecast.queries.exploration import approx_network_quantiles
from gaugecast.queries.inputs_sql import CURRENT_READINGS
from tests import brute_force
from tests import builders as make
from tests.comparing import run_sql


def assert_near_rank(values: np.ndarray, estimate: float, quantile: float) -> None:
    assert estimate in values
    assert (
        np.mean(values < estimate) <= quantile + 0.001
        and np.mean(values <= estimate) >= quantile - 0.001
    )


def test_network_quantiles(spark, network):
    readings = run_sql(
        network, f"SELECT *, month(obs_date) AS month_no FROM ({CURRENT_READINGS})"
    ).to_pandas()
    rows = approx_network_quantiles(spark, network).collect()
    assert len(rows) == 48
    for row in rows:
        values = (
            readings[row.column_name][readings.month_no == row.month_no]
            .dropna()
            .to_numpy()
        )
        assert row.n_values == len(values)
        for name, quantile in NETWORK_QUANTILES.items():
            assert_near_rank(values, row[name], quantile)


def test_network_drift_is_exact_given_approximate_bin_edges(spark, network):
    samples = run_sql(network, SEASONAL_SIDES).to_pandas()
    rows = approx_network_drift(spark, network).collect()
    assert len(rows) == 4
    for row in rows:
        current, reference = (
            samples[row.column_name][samples.side == side].dropna()
            for side in ("current", "reference")
        )
        assert (row.n_current, row.n_reference, len(row.edges)) == (
            len(current),
            len(reference),
            9,
        )
        for decile, edge in enumerate(row.edges, start=1):
            assert_near_rank(reference.to_numpy(), edge, decile / 10)
        assert row.psi == pytest.approx(
            brute_force.compute_psi(row.edges, list(reference), list(current))
        )


def test_network_drift_is_null_without_reference_data(spark, workspace):
    rows = approx_network_drift(
        spark,
        workspace(daily_readings=make.gauge_readings(1, 40, tmin_c=None)).input_dir,
    ).collect()
    assert (
        sorted(row[1:] for row in rows)
        == [(0, 0, None, None)] + [(40, 0, None, None)] * 3
    )


def test_false_alarm_rate_matches_simulation_regardless_of_row_order(spark, workspace):
    varying_rows = make.gauge_readings(-1, 500)
    rows = (
        varying_rows
        + make.gauge_readings(2, 100, flow_cfs=7.0)
        + make.gauge_readings(3, 30)
        + make.gauge_readings(4, 29)
    )
    actual = sorted(
        psi_null_test(spark, workspace(daily_readings=rows).input_dir).collect()
    )
    assert actual == sorted(
        psi_null_test(spark, workspace(daily_readings=rows[::-1]).input_dir).collect()
    )
    assert actual[3:] == [
        (2, 30, 100, 400, 0),
        (2, 90, 100, 400, 0),
        (3, 30, 30, 400, 0),
    ]
    rng = random.Random(0)
    flows = [row["flow_cfs"] for row in varying_rows]
    for row, size in zip(actual[:3], (30, 90, 180)):
        alarms = [
            brute_force.psi(rng.sample(flows, size), rng.sample(flows, size)) > 0.2
            for _ in range(500)
        ]
        assert (row.sample_size, row.false_alarm_share) == (
            size,
            pytest.approx(np.mean(alarms), abs=0.1),
        )
