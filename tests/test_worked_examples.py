"""Tests for report queries on small synthetic datasets, checked against hand-calculated values."""

from datetime import date
from math import expm1, inf, log

import pytest

from gaugecast.queries import drift, events, exploration, ingest, registry, skill
from tests import builders as make
from tests.builders import LAST_DAY

# PSI of a sample that falls entirely in one of ten equal-frequency bins:
# nine bin proportions drop from 0.1 to the 1e-6 floor and one rises to 1.
ONE_BIN_PSI = 0.9 * log(10) + 9 * (1e-6 - 0.1) * log(1e-6 / 0.1)


@pytest.fixture
def report(spark, workspace):
    """Return a factory that writes input tables and builds a query runner for them.

    The runner returns the selected columns of a query as sorted tuples.
    """

    def make_query_runner(**tables: list[dict]):
        input_dir = workspace(**tables).input_dir

        def run_query(
            query, columns: str, where: str = "true", **query_kwargs
        ) -> list[tuple]:
            df = (
                query(spark, input_dir, **query_kwargs)
                .filter(where)
                .select(columns.split())
                .orderBy(columns.split())
            )
            return [
                tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
                for row in df.collect()
            ]

        return run_query

    return make_query_runner


def readings(end_date: date = LAST_DAY, **columns: list) -> list[dict]:
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return [
        row | overrides
        for row, overrides in zip(make.gauge_readings(1, len(rows), end_date), rows)
    ]


def august(day: int) -> date:
    return date(2026, 8, day)


def test_summary_reports_for_six_days(report):
    run_query = report(
        daily_readings=readings(
            flow_cfs=[0.0, 1.0, 2.0, 3.0, 60.0, None],
            approval_status=["Approved"] * 4 + ["Provisional"] * 2,
            qualifier=["ICE", "ESTIMATED,ICE", "ice", None, None, None],
        )
    )
    overview_columns = (
        "n_rows null_flow median_flow mean_flow provisional_rows provisional_from"
    )
    assert run_query(exploration.record_overview, overview_columns) == [
        (6, 1, 2, 13.2, 2, august(29))
    ]
    assert run_query(exploration.provenance_counts, "label n_days", "n_days > 1") == [
        (None, 3),
        ("Approved", 4),
        ("Provisional", 2),
    ]
    assert run_query(
        exploration.estimated_days_by_month, "month_no estimated_days estimated_share"
    ) == [(8, 2, 1 / 3)]
    boxplot_columns = "q1 median_flow q3 whisker_low whisker_high n_outliers"
    assert run_query(exploration.monthly_flow_profile, boxplot_columns) == [
        (1, 2, 3, 0, 3, 1)
    ]
    bins = run_query(
        exploration.flow_histogram, "bin_no bin_high n_days", "flow_scale = 'plain'"
    )
    assert bins == [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1), (59, 60, 1)]
    hydrograph = run_query(
        exploration.event_hydrograph,
        "flow_cfs record_median_cfs",
        start=august(28),
        end=august(29),
    )
    assert hydrograph == [(3, 2), (60, 2)]


def test_reports_for_four_feature_rows_after_constant_flow_history(report):
    """Log flow is 1, 2, 4, 3, 5.

    Deviations from the mean are -1.5, -0.5, 1.5, 0.5 for the predictor and -1.5, 0.5, -0.5, 1.5 for the target.
    """
    flows = (
        [7.0] * 800
        + [None]
        + [7.0] * 30
        + [expm1(log_flow) for log_flow in (1, 2, 4, 3, 5)]
    )
    run_query = report(
        daily_readings=readings(
            flow_cfs=flows, precip_mm=[None] * 801 + [0.0] * 30 + [3, 1, 2, 0, 0]
        )
    )
    ranking = run_query(
        exploration.driver_correlation,
        "driver abs_correlation",
        "driver IN ('log_flow_t', 'precip_mm')",
    )
    assert ranking == [("log_flow_t", 2 / 5), ("precip_mm", 1)]
    assert run_query(exploration.persistence_density, "today_bin tomorrow_bin") == [
        (0, 0),
        (18, 36),
        (36, 54),
        (54, 18),
    ]
    hydrograph = run_query(exploration.recent_hydrograph, "obs_date record_median_cfs")
    assert (len(hydrograph), hydrograph[0]) == (731, (date(2024, 8, 30), 7))


def test_rain_response_curve_for_single_storm(report):
    flows = [10.0] * 6 + [40.0, 20.0] + [10.0] * 12
    run_query = report(
        daily_readings=readings(
            flow_cfs=flows, precip_mm=[0.0] * 5 + [50.0] + [0.0] * 14
        )
    )
    curve = run_query(exploration.rain_response_curve, "row_offset ratio_median")
    assert curve == list(zip(range(-2, 8), [1, 1, 1, 4, 2, 1, 1, 1, 1, 1]))


def test_flood_with_dip_splits_into_two_events_and_is_only_an_anomaly_when_skill_is_ok(
    report,
):
    flows = [10.0] * 800 + [50.0, 80.0, 10.0, 90.0]
    end_date = date(2026, 7, 4)
    run_query = report(
        daily_readings=readings(end_date, flow_cfs=flows),
        prediction_log=make.scores(1, 91, 0.1, end_date),
    )
    assert run_query(events.flood_events, "start_date n_days peak_flow_cfs") == [
        (date(2026, 7, 1), 2, 80),
        (date(2026, 7, 4), 1, 90),
    ]
    assert run_query(
        events.flood_replay, "obs_date pi status", "obs_date > DATE'2026-07-01'"
    ) == [
        (date(2026, 7, 2), None, "insufficient_history"),
        (date(2026, 7, 3), 0.75, "ok"),
        (date(2026, 7, 4), 0.75, "anomaly"),
    ]


def test_skill_reports_with_one_outlier_forecast(report):
    """The persistence error is always 0.2. The model error is 0.1, except for a single error of 2."""
    scores = make.scores(1, 200, 0.1)
    daily_readings = make.gauge_readings(1, 200)
    scores[100]["prediction"], daily_readings[100]["qualifier"] = (
        scores[100]["actual"] + 2,
        "ICE",
    )
    run_query = report(prediction_log=scores, daily_readings=daily_readings)
    episodes = run_query(skill.pi_breach_episodes, "start_date n_rows worst_pi ongoing")
    assert episodes == [(date(2026, 5, 23), 90, 1 - (4 + 0.89) / 3.6, False)]
    assert run_query(skill.skill_by_provenance, "estimated n_days rmse pi") == [
        (False, 199, 0.1, 0.75),
        (True, 1, 2, -99),
    ]
    misleading_months = run_query(
        skill.monthly_forecast_skill, "month_start n_usable pi", "nse_misleads"
    )
    assert misleading_months == [(date(2026, 5, 1), 31, 1 - (4 + 0.3) / 1.24)]


def test_detects_output_drift_when_predictions_exceed_prior_year_range(report):
    reference = make.scores(1, 40, 0, date(2025, 8, 30))
    current = make.scores(1, 40, 0)
    for i, (reference_row, current_row) in enumerate(zip(reference, current)):
        reference_row |= {"actual": i, "prediction": i + (-1) ** i}
        current_row |= {"actual": i, "prediction": i + 100}
    run_query = report(prediction_log=reference + current)
    variance = (40**2 - 1) / 12
    actual = run_query(drift.output_drift_report, "column_name psi drifted")
    assert actual == [("prediction", ONE_BIN_PSI, True), ("target", 0, False)]
    assert run_query(drift.regression_quality_shift, "side mean_error rmse r2") == [
        ("current", 100, 100, 1 - 100**2 / variance),
        ("reference", 0, 1, 1 - 1 / variance),
    ]


def test_detects_input_drift_when_only_tmin_differs_from_prior_year(report):
    ramp = [20 + i / 4 for i in range(40)]
    unchanged = dict.fromkeys(("flow_cfs", "precip_mm", "tmax_c"), ramp)
    end_date = date(2026, 6, 1)
    rows = readings(date(2025, 6, 1), **unchanged, tmin_c=ramp) + readings(
        end_date, **unchanged, tmin_c=[50.0] * 40
    )
    run_query = report(daily_readings=rows)
    injected_drift_filter = "psi > 0 AND column_name != 'tmin_c'"
    assert run_query(
        drift.corruption_stress_test,
        "scenario column_name psi drift_share",
        injected_drift_filter,
    ) == [
        ("flow_times_10", "flow_cfs", ONE_BIN_PSI, 0.5),
        ("precip_times_5", "precip_mm", ONE_BIN_PSI, 0.5),
        ("tmax_minus_15", "tmax_c", ONE_BIN_PSI, 0.5),
    ]
    assert run_query(
        drift.reference_choice_comparison, "baseline n_reference psi_tmin_c drift_share"
    ) == [
        ("calendar", 0, None, None),
        ("seasonal", 40, ONE_BIN_PSI, 0.25),
        ("unlimited", 40, ONE_BIN_PSI, 0.25),
    ]
    breaches = run_query(
        drift.calibrate_psi_limits,
        "column_name n_windows max_psi windows_alarming",
        "NOT limit_holds",
    )
    assert breaches == [("tmin_c", 1, ONE_BIN_PSI, 1)]
