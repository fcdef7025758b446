"""Command-line interface: ``python -m gaugecast <job> --input <folder> --output <folder>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugecast.config import DEFAULTS, Config
from gaugecast.functions.dates import as_utc
from gaugecast.operators.features import MAX_LOOKBACK
from gaugecast.operators.registry import version_history
from gaugecast.operators.strategies import BayesianSearch, GridSearch, RandomSearch
from gaugecast.plans import (
    calibrate,
    champions,
    daily,
    experiments,
    features,
    forecast,
    ingest,
    monitor,
    quality,
    rehearsals,
    retrain,
    tuning,
)
from gaugecast.plans.workspace import Workspace
from gaugecast.session import build_session
from gaugecast.sources.files import read_text
from gaugecast.streaming import readings, replay, scores, service
from gaugecast.streaming.runner import TriggerConfig

log = logging.getLogger("gaugecast")

STREAMS = {
    "pages": readings.stream_daily_flows,
    "loads": readings.follow_loads,
    "features": readings.follow_features,
    "settlements": scores.stream_settled_forecasts,
    "skill": scores.stream_retrain_triggers,
    "signals": service.stream_decisions,
    "requests": service.serve_requests,
}


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _run_tuning(ws: Workspace, args: argparse.Namespace) -> DataFrame:
    strategies = (
        GridSearch(),
        RandomSearch(n_trials=args.trials),
        BayesianSearch(n_trials=args.trials),
    )
    return tuning.tune(
        ws,
        args.now,
        [strategy for strategy in strategies if strategy.name in args.methods],
    )


def _get_registry_history(ws: Workspace, _: argparse.Namespace) -> DataFrame:
    history_df = version_history(
        ws.registry("model_versions"), ws.moves(), ws.registry("training_runs")
    )
    return history_df.orderBy(["gauge_id", "model_version"], ascending=[True, False])


def _parse_gauge_ids(text: str) -> list[int] | None:
    return None if text == "all" else [int(gauge) for gauge in text.split(",")]


def _parse_versions(text: str) -> dict[int, int]:
    return {
        int(gauge): int(version)
        for gauge, version in (pair.split("=") for pair in text.split(","))
    }


def _versions_to_df(ws: Workspace, versions: dict[int, int] | None) -> DataFrame | None:
    return versions and ws.spark.createDataFrame(
        list(versions.items()), "gauge_id BIGINT, model_version BIGINT"
    )


class Job(NamedTuple):
    """A subcommand with its help text, handler and job-specific options."""

    summary: str
    run: Callable[[Workspace, argparse.Namespace], DataFrame]
    options: Sequence[str] = ()


_VERSIONS_OPTION = {
    "type": _parse_versions,
    "help": "gauge=version pairs separated by commas",
}
_METHODS = [strategy.name for strategy in tuning.ALL_STRATEGIES]
COMMON_OPTIONS = ("--input", "--output", "--config", "--now", "--show")
OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder of the written tables"},
    "--config": {"help": "TOML file that overrides limits"},
    "--now": {
        "type": _parse_timestamp,
        "help": "run time, by default the present; repeat it to resume a run",
    },
    "--show": {"type": int, "default": 20, "help": "rows of the result to print"},
    "--start": {"type": date.fromisoformat, "help": "first date; open by default"},
    "--end": {"type": date.fromisoformat, "help": "last date; open by default"},
    "--cut": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first date that is not history",
    },
    "--since": {
        "type": _parse_timestamp,
        "required": True,
        "help": "when the table was built or last refreshed",
    },
    "--memory": {
        "type": int,
        "default": MAX_LOOKBACK,
        "help": "longest lag or window, in rows",
    },
    "--drift": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "judge drift and events",
    },
    "--settings": {"help": "file of tree settings, such as builtin:crippled.json"},
    "--gauges": {
        "type": _parse_gauge_ids,
        "required": True,
        "help": "gauge ids separated by commas, or 'all'",
    },
    "--methods": {"nargs": "+", "choices": _METHODS, "default": _METHODS},
    "--trials": {
        "type": int,
        "default": RandomSearch.n_trials,
        "help": "budget of a random or Bayesian search",
    },
    "--ticks": {"type": int, "default": 1, "help": "dates per micro-batch"},
    "--files-per-batch": {"type": int, "help": "most files per micro-batch"},
    "--interval": {"help": "keep running with this trigger, such as '1 minute'"},
    "--newest-only": {
        "action": "store_true",
        "help": "score only each gauge's newest day",
    },
    "--window": {
        "type": int,
        "help": "scores per PI window; by default the configured number",
    },
    "--quantile": {
        "type": float,
        "default": 0.01,
        "help": "share of past windows that may raise an alarm",
    },
    "--every": {"type": int, "default": 31, "help": "days between two retrainings"},
    "--to": {"required": True, "help": "new folder of input tables"},
    "--versions": _VERSIONS_OPTION,
    "versions": _VERSIONS_OPTION,
    "stream": {"choices": STREAMS},
}

JOBS = {
    "daily": Job(
        "run everything from ingest to retraining",
        lambda ws, args: daily.run_daily(ws, args.now, args.settings),
        ["--settings"],
    ),
    "ingest": Job(
        "build the raw daily table from landed documents",
        lambda ws, _: ingest.ingest(ws),
    ),
    "merge": Job(
        "ingest, then upsert the fetched days into the history that all later jobs read",
        lambda ws, args: ingest.ingest_and_merge(ws, args.now),
    ),
    "compact": Job(
        "reduce the appended loads to one row per gauge and day",
        lambda ws, _: ingest.compact(ws),
    ),
    "validate": Job(
        "run the quality gate", lambda ws, args: quality.validate(ws, args.now.date())
    ),
    "quarantine": Job(
        "set out-of-range readings apart", lambda ws, _: quality.quarantine(ws)
    ),
    "features": Job(
        "build the feature table",
        lambda ws, args: features.build_features(ws, args.memory),
        ["--memory"],
    ),
    "refresh": Job(
        "apply newer loads to the feature table",
        lambda ws, args: features.refresh_features(ws, args.since),
        ["--since"],
    ),
    "forecast": Job(
        "forecast tomorrow's flow for every gauge", lambda ws, _: forecast.forecast(ws)
    ),
    "serve": Job(
        "answer the landed forecast requests", lambda ws, _: forecast.serve(ws)
    ),
    "score": Job(
        "score a span with the champions or with named versions",
        lambda ws, args: forecast.score_span(
            ws, args.start, args.end, _versions_to_df(ws, args.versions)
        ),
        ["--start", "--end", "--versions"],
    ),
    "backfill": Job(
        "score each past day with the version that served it",
        lambda ws, _: forecast.backfill(ws),
    ),
    "monitor": Job(
        "score, measure, decide and log",
        lambda ws, args: monitor.monitor(
            ws, args.now, args.start, args.end, args.drift, args.newest_only
        ),
        ["--start", "--end", "--drift", "--newest-only"],
    ),
    "calibrate": Job(
        "suggest alarm levels from the prediction history that monitoring wrote",
        lambda ws, args: calibrate.calibrate(
            ws, calibrate.half_yearly_ends(args.now.date()), args.window, args.quantile
        ),
        ["--window", "--quantile"],
    ),
    "decide": Job(
        "log decisions on recorded monitoring passes",
        lambda ws, _: monitor.log_recorded_passes(ws),
    ),
    "retrain": Job(
        "fit, register and gate a candidate for every gauge",
        lambda ws, args: retrain.retrain(ws, args.now, args.settings),
        ["--settings"],
    ),
    "registry": Job(
        "list the newest model versions; changes nothing", _get_registry_history
    ),
    "rollback": Job(
        "return to the last earlier version that passed the gate",
        lambda ws, args: champions.rollback(ws, args.now, args.gauges),
        ["--gauges"],
    ),
    "promote": Job(
        "make named versions serve, without the gate",
        lambda ws, args: champions.promote(
            ws, args.now, _versions_to_df(ws, args.versions)
        ),
        ["versions"],
    ),
    "snapshot": Job(
        "export the readings that named versions were trained on",
        lambda ws, args: champions.export_snapshot(
            ws, _versions_to_df(ws, args.versions), args.to
        ),
        ["versions", "--to"],
    ),
    "tune": Job(
        "search tree settings and save the best", _run_tuning, ["--methods", "--trials"]
    ),
    "compare-searches": Job(
        "compare past searches", lambda ws, _: tuning.compare_past_searches(ws)
    ),
    "select-settings": Job(
        "store each gauge's best past settings for retraining",
        lambda ws, args: tuning.select_gauge_settings(ws, args.now),
    ),
    "backtest": Job(
        "train once on history and score all days after it",
        lambda ws, args: experiments.backtest_healthy_model(ws, args.cut),
        ["--cut"],
    ),
    "walk-forward": Job(
        "rehearse retraining from a past date on, in a registry of its own",
        lambda ws, args: rehearsals.rehearse_retraining(
            ws, args.cut, args.end or args.now.date(), args.every
        ),
        ["--cut", "--end", "--every"],
    ),
    "replay": Job(
        "replay past days through the monitor",
        lambda ws, args: replay.replay(ws, args.cut, args.now, args.ticks),
        ["--cut", "--ticks"],
    ),
    "stream": Job(
        "run a streaming job",
        lambda ws, args: STREAMS[args.stream](
            ws, TriggerConfig(args.files_per_batch, args.interval)
        ),
        ["stream", "--files-per-batch", "--interval"],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gaugecast", description="River flow forecasting and monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.summary, description=job.summary
        )
        for option in (*COMMON_OPTIONS, *job.options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = build_parser().parse_args(arguments)
    args.now = args.now or datetime.now(UTC)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    log.info("running %s with --now %s", args.job, args.now.isoformat())
    spark = build_session(f"gaugecast {args.job}")
    config = (
        Config.from_toml(read_text(spark, args.config)) if args.config else DEFAULTS
    )
    result_df = JOBS[args.job].run(
        Workspace(spark, args.input, args.output, config), args
    )
    if result_df.isEmpty():
        print(f"{args.job}: nothing to report")
    else:
        result_df.show(args.show, truncate=40)
