"""Shared pytest fixtures."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from gaugecast.plans.workspace import Workspace
from gaugecast.session import build_session
from gaugecast.sources.tables import Table
from tests.builders import SimulatedCrash, write_inputs
from tests.odd_network import edge_case_tables

# On small test datasets, JIT-optimising generated code takes longer than running it.
FAST_STARTUP_JVM_OPTS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=400m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession with an unusual time zone and small Arrow batches to expose any dependence on either."""
    session = build_session(
        "gaugecast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTS,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of the smallest sample dataset."""
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def network(tmp_path_factory: pytest.TempPathFactory, sample_dir: Path) -> str:
    """Return an input directory that combines the sample tables with the edge-case gauges."""
    return write_inputs(
        tmp_path_factory.mktemp("network"), edge_case_tables(), on_top_of=sample_dir
    )


@pytest.fixture
def workspace(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Workspace]:
    """Return a factory that builds a Workspace from rows per input table; omitted tables are empty."""

    def make_workspace(**tables: list[dict]) -> Workspace:
        input_dir = write_inputs(tmp_path_factory.mktemp("input"), tables)
        return Workspace(spark, input_dir, str(tmp_path_factory.mktemp("output")))

    return make_workspace


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that injects a simulated crash just before the next write to the named table."""
    original_write = Table._write
    tables_to_fail = set()

    def write_or_fail(table: Table, *args):
        if (name := table.path.rpartition("/")[2]) in tables_to_fail:
            tables_to_fail.remove(name)
            raise SimulatedCrash(name)
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_or_fail)
    return tables_to_fail.add


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of each DataFrame written during the test, keyed by output path."""
    plans = {}

    def with_plan_capture(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, path: str, *args, **kwargs):
            plans[path] = re.sub(
                r"#\d+L?",
                "",
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
            return write(writer, path, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans
