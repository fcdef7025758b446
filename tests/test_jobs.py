"""Tests for the monitoring and daily jobs and the CLI."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from gaugecast.cli import main
from gaugecast.operators.readings import WEATHER_COLUMNS
from gaugecast.plans.workspace import Workspace
from tests import builders as make


def test_every_command_reports_empty_tables_without_failing(workspace, capsys):
    commands = [
        "daily",
        "merge",
        "compact",
        "validate",
        "quarantine",
        "features --memory 7",
        "forecast",
        "serve",
        "score --start 2026-01-01",
        "backfill",
        "monitor --no-drift",
        "calibrate --window 30",
        "decide",
        "retrain",
        "registry",
        "rollback --gauges all",
        "walk-forward --cut 2026-01-01 --end 2026-01-02",
        "tune --methods random --trials 2",
        "compare-searches",
        "select-settings",
        "backtest --cut 2020-01-01",
        "replay --cut 2026-08-01",
        "stream skill --files-per-batch 1",
    ]
    workspaces = {command: workspace() for command in commands}
    cli_args = [
        [*command.split(), "--input", ws.input_dir, "--output", ws.output_dir]
        for command, ws in workspaces.items()
    ]
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(main, cli_args))
    stdout = capsys.readouterr().out
    assert [
        command
        for command in commands
        if f"{command.split()[0]}: nothing to report" not in stdout
    ] == []


def test_new_deployment_produces_forecast_from_raw_payloads(spark, tmp_path):
    rows = make.gauge_readings(1, 520)
    ws = Workspace(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    days = [row["obs_date"].isoformat() for row in rows]
    flows = make.flow_payload(
        [{"time": day, "value": row["flow_cfs"]} for day, row in zip(days, rows)]
    )
    weather = make.weather_payload(
        days, *([row[name] for row in rows] for name in WEATHER_COLUMNS)
    )
    make.append_input_file(ws.input_dir, "gauges", [make.gauge_row(1)])
    make.append_input_file(ws.input_dir, "flow_pages", [make.flow_page(1, 1, flows)])
    make.append_input_file(
        ws.input_dir, "weather_responses", [make.weather_response(1, weather)]
    )
    for job in ("merge", "retrain", "forecast"):
        main([job, "--input", ws.input_dir, "--output", ws.output_dir])
    (forecast,) = ws.table("forecasts").read().collect()
    assert (forecast.as_of_date, forecast.outcome) == (make.LAST_DAY, "ok")


def test_cli_forwards_run_time_and_config(workspace, tmp_path, capsys):
    ws = workspace(daily_readings=make.gauge_readings(1, 5))
    (config := tmp_path / "limits.toml").write_text("[quality]\ndefault_min_rows = 5")
    path_args = ["--input", ws.input_dir, "--output", ws.output_dir]
    main(["validate", *path_args, "--config", str(config), "--now", "2026-09-09"])
    assert "the newest reading is 10 days old" in capsys.readouterr().out
