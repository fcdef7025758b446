"""Builders for small test input tables. All gauges, readings, payloads and models are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from gaugecast.sources.inputs import INPUT_SCHEMAS

NOW = datetime(2026, 9, 1, 6, tzinfo=UTC)
LAST_DAY = date(2026, 8, 30)

_ids = count(10**15)


class SimulatedCrash(Exception):
    """Raised to simulate an application stopping mid-run."""


@cache
def arrow_schema(name: str) -> pa.Schema:
    """Convert an input table's declared schema to an Arrow schema."""
    ddl = INPUT_SCHEMAS[name].replace(":", "").replace("TIMESTAMP", "TIMESTAMPTZ")
    for spark_type, duckdb_type in {
        "ARRAY<STRING>": "STRING[]",
        "ARRAY<DOUBLE>": "DOUBLE[]",
        "ARRAY<STRUCT<": "STRUCT(",
        ">>": ")[]",
    }.items():
        ddl = ddl.replace(spark_type, duckdb_type)
    with duckdb.connect() as connection:
        return (
            connection.sql(f"SET timezone = 'UTC'; CREATE TABLE t ({ddl}); FROM t")
            .to_arrow_table()
            .schema
        )


def append_input_file(
    input_dir: str | Path, name: str, rows: list[dict] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    (table_dir := Path(input_dir, f"{name}.parquet")).mkdir(parents=True, exist_ok=True)
    rows = (
        pa.Table.from_pylist(rows, arrow_schema(name))
        if isinstance(rows, list)
        else rows
    )
    pq.write_table(rows, table_dir / f"part-{next(_ids)}.parquet")


def write_inputs(
    input_dir: Path, tables: dict[str, list[dict]], on_top_of: Path | None = None
) -> str:
    """Write every input table (empty if no rows are given), also copying any base data from ``on_top_of``."""
    for name in INPUT_SCHEMAS:
        append_input_file(input_dir, name, tables.get(name, []))
        if on_top_of:
            append_input_file(
                input_dir, name, pq.read_table(on_top_of / f"{name}.parquet")
            )
    return str(input_dir)


def collect_by_gauge(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by gauge ID, asserting one row per gauge."""
    rows = df.collect()
    assert len({row.gauge_id for row in rows}) == len(rows)
    return {row.gauge_id: row for row in rows}


def date_range(num_days: int, end_date: date = LAST_DAY) -> list[date]:
    """Return ``num_days`` consecutive dates ending on ``end_date``."""
    return [end_date - timedelta(offset) for offset in reversed(range(num_days))]


def gauge_readings(
    gauge: int, num_days: int, end_date: date = LAST_DAY, **overrides
) -> list[dict]:
    """Generate readings with a learnable next-day pattern: flow decays steadily and rises the day after rain."""
    rng = np.random.default_rng(abs(gauge))
    level = 0.0
    rows = []
    for day in date_range(num_days, end_date):
        precip = round(float(rng.exponential(8)), 1) if rng.random() < 0.35 else 0.0
        tmax = round(
            12 - 12 * np.cos(day.timetuple().tm_yday / 58.1) + rng.normal(0, 3), 1
        )
        reading = {
            "reading_id": next(_ids),
            "gauge_id": gauge,
            "obs_date": day,
            "flow_cfs": round(float(np.exp(4 + level)), 1),
            "approval_status": "Approved",
            "precip_mm": precip,
            "tmax_c": float(tmax),
            "tmin_c": round(float(tmax - rng.uniform(4, 12)), 1),
            "loaded_at": datetime(day.year, day.month, day.day, 1, tzinfo=UTC)
            + timedelta(1),
        }
        rows.append(reading | overrides)
        level = 0.85 * level + 0.04 * precip + rng.normal(0, 0.02)
    return rows


def redelivered_reading(reading: dict, loaded_at: datetime = NOW, **overrides) -> dict:
    """Copy a reading with a new ID and load time to simulate a redelivery."""
    return reading | {"reading_id": next(_ids), "loaded_at": loaded_at} | overrides


def gauge_row(gauge: int, min_rows: int | None = 1, **settings) -> dict:
    """Build a gauge configuration row."""
    return {
        "gauge_id": gauge,
        "site_code": f"T-{gauge}",
        "min_rows": min_rows,
    } | settings


def stump(
    predictor: str | None = "precip_mm",
    threshold: float | None = 2.05,
    leaves=(-0.1, 0.3),
) -> dict:
    """Build a decision tree with a single split."""
    return {
        "predictors": [predictor],
        "thresholds": [threshold],
        "leaves": list(leaves),
    }


def model_version(
    gauge: int, version: int, trees: list | None = None, base_score: float = 4.5
) -> dict:
    """Build a row for a registered model version."""
    return {
        "run_id": f"run-{gauge}-{version}",
        "gauge_id": gauge,
        "model_version": version,
        "registered_at": NOW - timedelta(5),
        "base_score": base_score,
        "trees": [stump()] if trees is None else trees,
    }


def run(gauge: int, version: int, promoted: str | None = "true", **overrides) -> dict:
    """Build the training run row for a registered model version."""
    id_fields = {
        "run_id": f"run-{gauge}-{version}",
        "gauge_id": gauge,
        "experiment": "deploy",
    }
    return (
        id_fields | {"started_at": NOW - timedelta(5), "promoted": promoted} | overrides
    )


def champion_change(
    gauge: int, version: int, moved_at: datetime = NOW - timedelta(4)
) -> dict:
    """Build a row for a model promotion or rollback."""
    return {
        "move_id": next(_ids),
        "gauge_id": gauge,
        "model_version": version,
        "moved_at": moved_at,
    }


def scores(
    gauge: int,
    num_days: int,
    model_error: float,
    end_date: date = LAST_DAY,
    **overrides,
) -> list[dict]:
    """Build prediction log rows with constant errors: 0.2 for persistence and ``model_error`` for the model."""
    return [
        {
            "score_id": next(_ids),
            "gauge_id": gauge,
            "obs_date": day,
            "run_id": f"run-{gauge}-1",
            "prediction": 5 + i % 7 + model_error,
            "actual": 5.0 + i % 7,
            "persistence": 5.2 + i % 7,
            "scored_at": NOW - timedelta(4),
        }
        | overrides
        for i, day in enumerate(date_range(num_days, end_date))
    ]


def flow_payload(records: list, next_href: str | None = None) -> str:
    """Build the JSON payload of a flow page. Dicts are nested under ``properties``; other values are left as is."""
    features = [
        {"properties": entry} if isinstance(entry, dict) else entry for entry in records
    ]
    links = [{"rel": "self", "href": "here"}] + [{"rel": "next", "href": next_href}] * (
        next_href is not None
    )
    return json.dumps({"features": features, "links": links})


def flow_page(
    gauge: int, fetch_id: int, payload: str | None, followed_href: str | None = None
) -> dict:
    """Build a row for a raw flow page."""
    metadata = {
        "page_id": next(_ids),
        "gauge_id": gauge,
        "fetch_id": fetch_id,
        "fetched_at": NOW,
    }
    return metadata | {"followed_href": followed_href, "payload": payload}


def weather_payload(dates: list, precip: list, tmax: list | str, tmin: list) -> str:
    """Build the JSON payload of a weather response."""
    arrays = {
        "time": dates,
        "precipitation_sum": precip,
        "temperature_2m_max": tmax,
        "temperature_2m_min": tmin,
    }
    return json.dumps({"daily": arrays})


def weather_response(gauge: int, payload: str | None) -> dict:
    """Build a row for a raw weather response."""
    return {
        "response_id": next(_ids),
        "gauge_id": gauge,
        "fetched_at": NOW,
        "payload": payload,
    }


def observations(readings: list[dict]) -> list[dict]:
    """Convert readings to the observation format used in forecast requests."""
    measures = ("flow_cfs", "precip_mm", "tmax_c", "tmin_c")
    return [
        {"obs_date": row["obs_date"].isoformat()}
        | {name: row[name] for name in measures}
        for row in readings
    ]


def forecast_request(
    gauge: int, observation_rows: list | None, received_at: datetime = NOW
) -> dict:
    """Build a forecast request row."""
    return {
        "request_id": next(_ids),
        "gauge_id": gauge,
        "received_at": received_at,
        "observations": observation_rows,
    }


def monitoring_pass(gauge: int, **overrides) -> dict:
    """Build a monitoring pass row with healthy signals by default."""
    metadata = {
        "pass_id": next(_ids),
        "gauge_id": gauge,
        "logged_at": NOW,
        "as_of": LAST_DAY,
    }
    healthy_signals = {
        "quality_passed": True,
        "pi": 0.3,
        "model_age_days": 5.0,
        "nonfinite_predictions": 0,
    }
    return metadata | healthy_signals | overrides


def trial(
    gauge: int, run_id: str, trial_number: int, fold_rmse: list | None, **settings
) -> dict:
    """Build a trial row from a previous hyperparameter search."""
    id_fields = {
        "trial_id": next(_ids),
        "run_id": run_id,
        "gauge_id": gauge,
        "trial_no": trial_number,
    }
    return id_fields | {"fold_rmse": fold_rmse} | settings
