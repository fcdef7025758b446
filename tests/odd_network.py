"""Edge-case test data for a small gauge network. All data, including the corrupt payloads, is synthetic."""

from datetime import UTC, date, datetime, timedelta
from math import inf, nan

from tests import builders as make
from tests.builders import NOW

(
    LEAP_END,
    HOLES,
    CONSTANT,
    ONE_DAY,
    NO_VALUES,
    SOUND,
    BROKEN_MODEL,
    RELOADED,
    LEAP_START,
    UNLISTED,
) = range(-3, 7)


def edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    listed_gauge_ids = (
        LEAP_END,
        HOLES,
        CONSTANT,
        NO_VALUES,
        SOUND,
        BROKEN_MODEL,
        RELOADED,
    )
    return {
        "gauges": [
            *map(make.gauge_row, listed_gauge_ids),
            make.gauge_row(ONE_DAY, None, start_date=date(2026, 8, 30)),
        ],
        "daily_readings": _readings(),
        "flow_pages": _pages(),
        "weather_responses": _responses(),
        "forecast_requests": _requests(),
        "prediction_log": _scores(),
        "monitor_signals": _signals(),
        "tuning_trials": _trials(),
        **_registry(),
    }


def _readings() -> list[dict]:
    faulty_rows = make.gauge_readings(HOLES, 520)
    for i, overrides in {
        60: {"flow_cfs": inf},
        110: {"flow_cfs": -1.0},
        150: {"flow_cfs": -0.5, "qualifier": "ice", "approval_status": " Provisional"},
        190: {"precip_mm": nan, "qualifier": ""},
        230: {"tmin_c": -inf, "tmax_c": 61.0, "qualifier": "NOTICE"},
        270: {"flow_cfs": 999999.0, "approval_status": None},
        300: {"tmax_c": -0.0, "tmin_c": -60.0, "flow_cfs": 100000.0},
    }.items():
        faulty_rows[i] |= overrides
    late_rows = [
        make.redelivered_reading(faulty_rows.pop(400)),
        make.redelivered_reading(faulty_rows[350], flow_cfs=None, qualifier="REVISED"),
        make.redelivered_reading(faulty_rows[190], precip_mm=1.0),
        make.redelivered_reading(faulty_rows[40], approval_status="Provisional"),
        make.redelivered_reading(
            faulty_rows[470], flow_cfs=faulty_rows[470]["flow_cfs"] + 1e-8
        ),
    ]
    del faulty_rows[428:433]
    initial_rows = make.gauge_readings(RELOADED, 140)
    reloads = [
        make.redelivered_reading(row, NOW - timedelta(hours=load))
        for load in range(30)
        for row in initial_rows
    ]
    return [
        *make.gauge_readings(LEAP_END, 1500, date(2024, 12, 31)),
        *make.gauge_readings(LEAP_START, 3800, date(2024, 5, 28)),
        *faulty_rows,
        *late_rows,
        *make.gauge_readings(CONSTANT, 460, flow_cfs=0.0, precip_mm=0.0, tmax_c=0.1),
        *make.gauge_readings(ONE_DAY, 1) * 3,
        *make.gauge_readings(
            NO_VALUES, 40, flow_cfs=None, precip_mm=nan, tmax_c=None, tmin_c=None
        ),
        *make.gauge_readings(SOUND, 800),
        *make.gauge_readings(BROKEN_MODEL, 60),
        *initial_rows,
        *reloads,
    ]


def _pages() -> list[dict]:
    values = [
        "12",
        " 7.5 ",
        "+1e2",
        ".5",
        "5.",
        3,
        2.25,
        "Ice",
        "1,240",
        "NaN",
        "1e999",
        "1d",
        "",
        True,
        None,
    ]
    timestamps = [
        "2026-08-01T01:02:03",
        "2026-08-01T01:02:03.25+05:30",
        "2026-08-01T23:59:59Z",
        "2026-08-01",
        "soon",
    ]
    qualifiers = [["ICE", "ESTIMATED"], [], "REVISED", None]
    records = [
        {
            "time": f"2026-08-{i + 1:02}",
            "value": value,
            "last_modified": timestamps[i % 5],
            "qualifier": qualifiers[i % 4],
        }
        for i, value in enumerate(values)
    ]
    bad_dates = [
        {"time": day, "value": "1"}
        for day in ("2026-02-30", "2026-8-1", "2026-08-01 ", "2026-08-01\n", 5)
    ]
    malformed = [
        None,
        7,
        {"Time": "2026-08-20", "value": "1"},
        {"time": "1943-12-31"},
        {"time": "2026-08-01"},
    ]
    valid = make.flow_payload(
        [{"time": "2026-08-29", "value": "4"}, {"time": "2026-08-31", "value": "61"}]
    )
    first_page = make.flow_page(
        UNLISTED, 1, make.flow_payload(records + bad_dates + malformed, "a")
    )
    corrupt = (
        None,
        "",
        valid[:-9],
        valid + " junk",
        valid + "]",
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
    )
    return [
        first_page,
        first_page,
        make.flow_page(UNLISTED, 1, make.flow_payload([], "b"), "a"),
        make.flow_page(UNLISTED, 1, make.flow_payload([], "a"), "b"),
        make.flow_page(UNLISTED, 1, make.flow_payload([]), "orphan"),
        *(
            make.flow_page(UNLISTED, 0, payload)
            for payload in (*corrupt, '{"features": {}}', '{"Features": []}')
        ),
        make.flow_page(ONE_DAY, 2, valid),
        make.flow_page(SOUND, 3, valid),
        make.flow_page(CONSTANT, 4, valid),
        make.flow_page(CONSTANT, 5, None),
    ]


def _responses() -> list[dict]:
    days = ["2026-08-01", "2026-08-01", "2026-08-02", "n/a"]
    mixed_types = make.weather_payload(
        days, [1, 2.5, "3", None], [True, 20, [1], 1e2], [0, -0.5, None, 4]
    )
    return [
        *[make.weather_response(UNLISTED, mixed_types)] * 2,
        make.weather_response(
            UNLISTED, make.weather_payload(["2026-08-02"], [None], [None], [None])
        ),
        make.weather_response(UNLISTED, make.weather_payload(days, [1], [2], [3])),
        make.weather_response(UNLISTED, make.weather_payload([], [], "warm", [])),
        *(
            make.weather_response(UNLISTED, payload)
            for payload in (None, mixed_types + "}", '{"daily": 3}')
        ),
        make.weather_response(
            SOUND, make.weather_payload(["2026-08-31"], [3.5], [25], [15])
        ),
    ]


def _registry() -> dict[str, list[dict]]:
    unbalanced_tree = {
        "predictors": ["month_no", "tmax_c"],
        "thresholds": [6.0, 10.05],
        "leaves": [0.1, 0.2, 0.3],
    }
    edge_case_forests = [
        [
            make.stump(),
            unbalanced_tree,
            {"predictors": [], "thresholds": [], "leaves": [0.5]},
        ],
        [],
        [None],
        [make.stump("no_such_column")],
        [make.stump(None)],
        [make.stump(threshold=None)],
        [make.stump(threshold=1e9, leaves=[0.25])],
        [make.stump(leaves=[nan, None])],
        [{"predictors": None, "thresholds": None, "leaves": [1.0]}],
    ]
    versions = [
        make.model_version(SOUND, 3 * i + 1, trees)
        for i, trees in enumerate(edge_case_forests * 2)
    ]
    return {
        "model_versions": [
            *versions,
            *(
                make.model_version(gauge, 1)
                for gauge in (HOLES, CONSTANT, ONE_DAY, RELOADED, LEAP_END, LEAP_START)
            ),
            make.model_version(CONSTANT, 2),
            make.model_version(BROKEN_MODEL, 1, [make.stump(leaves=[800.0, inf])]),
        ],
        "champion_moves": [
            make.champion_change(SOUND, 10, NOW - timedelta(2)),
            *(
                make.champion_change(gauge, 1)
                for gauge in (
                    SOUND,
                    HOLES,
                    CONSTANT,
                    ONE_DAY,
                    BROKEN_MODEL,
                    RELOADED,
                    LEAP_END,
                )
            ),
            make.champion_change(LEAP_START, 99),
            make.champion_change(UNLISTED, 1),
        ],
        "training_runs": [
            make.run(SOUND, 1, started_at=NOW - timedelta(45), test_pi=nan),
            make.run(HOLES, 1, "TRUE", started_at=None),
            make.run(CONSTANT, 1, started_at=NOW - timedelta(30, 432)),
            make.run(LEAP_START, 1),
            make.run(
                SOUND,
                100,
                None,
                experiment="tuning",
                tuning_method="grid",
                duration_s=inf,
            ),
            make.run(SOUND, 101, None, experiment="tuning"),
        ],
    }


def _requests() -> list[dict]:
    observations = make.observations(make.gauge_readings(SOUND, 36))
    faults = [
        {"flow_cfs": -5.0},
        {"precip_mm": inf, "tmin_c": nan},
        {"obs_date": " 2026-08-01"},
        {"obs_date": None},
    ]
    boundary_row = observations[-1] | {
        "flow_cfs": 100000.0,
        "precip_mm": 500.0,
        "tmax_c": 60.0,
        "tmin_c": -60.0,
    }
    return [
        *[
            make.forecast_request(
                SOUND, observations[::-1], datetime(2026, 8, 30, 23, 59, 59, tzinfo=UTC)
            )
        ]
        * 2,
        *(
            make.forecast_request(SOUND, short_history)
            for short_history in (None, [], observations[:30], [None])
        ),
        *(
            make.forecast_request(SOUND, [observations[0] | fault, *observations])
            for fault in faults
        ),
        make.forecast_request(SOUND, [*observations, None]),
        make.forecast_request(SOUND, [*observations, boundary_row]),
        make.forecast_request(SOUND, [boundary_row, *observations]),
        *(
            make.forecast_request(gauge, observations[:31])
            for gauge in (BROKEN_MODEL, UNLISTED, LEAP_START)
        ),
    ]


def _scores() -> list[dict]:
    faulty = make.scores(SOUND, 500, 0.1)
    faulty[100]["prediction"], faulty[101]["actual"], faulty[300]["persistence"] = (
        inf,
        nan,
        None,
    )
    rescored = make.scores(
        SOUND, 150, 0.7, date(2026, 4, 1), run_id=f"run-{SOUND}-10", scored_at=NOW
    )
    constant = make.scores(
        CONSTANT, 120, 0.0, actual=0.1, persistence=0.1, scored_at=NOW - timedelta(9)
    )
    null_predictions = make.scores(NO_VALUES, 3, 0.0, prediction=None)
    return [
        *faulty[:200],
        *faulty[205:],
        *rescored,
        *rescored[:9],
        *constant,
        *null_predictions,
    ]


def _signals() -> list[dict]:
    monday = datetime(2026, 8, 24, 0, 30, tzinfo=UTC)
    cases = [
        {
            "quality_passed": None,
            "nonfinite_predictions": None,
            "duration_s": 0.0,
            "logged_at": monday,
        },
        {"quality_passed": False, "duration_s": inf},
        {"nonfinite_predictions": 1200, "duration_s": 2.0, "rows_scored": 10},
        {"model_age_days": nan, "duration_s": 3.0},
        *({"model_age_days": age} for age in (30.0, 30.5, 31.5, inf)),
        *({"pi": pi} for pi in (nan, 0.0, -0.0004, -0.0625, -inf)),
        *(
            {"is_anomaly": True, "flow_cfs": 12345.125, "times_p99": ratio}
            for ratio in (2.0, 1.5, 10.0, None)
        ),
        *(
            {"drift_share": share, "logged_at": monday - timedelta(14)}
            for share in (0.25, 0.375, nan)
        ),
    ]
    rows = [make.monitoring_pass(SOUND, **overrides) for overrides in cases]
    return rows + rows[:4]


def _trials() -> list[dict]:
    errors = [
        None,
        [0.3] * 5,
        [0.1] * 4,
        [0.2] * 5,
        [0.1, nan, 0.1, 0.1, 0.1],
        [0.2] * 5,
        [0.1, None, 0.1, 0.1, inf],
    ]
    run_id = f"run-{SOUND}-100"
    trials = [
        make.trial(SOUND, run_id, 40_000 * i, fold_errors, max_depth=i)
        for i, fold_errors in enumerate(errors)
    ]
    return [
        *trials,
        make.trial(HOLES, "unknown-run", 0, [0.5] * 5),
        make.trial(CONSTANT, "failed-run", 0, []),
    ]
