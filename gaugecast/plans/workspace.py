"""Access to a job's input and output tables."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugecast.config import DEFAULTS, Config
from gaugecast.functions.dates import as_utc
from gaugecast.operators import registry
from gaugecast.operators.features import MAX_LOOKBACK
from gaugecast.operators.quality import count_duplicates_per_gauge
from gaugecast.operators.readings import get_current_readings, filter_newer_deliveries
from gaugecast.operators.spans import prune_to_padded_span
from gaugecast.plans.layouts import LAYOUTS
from gaugecast.sources import files
from gaugecast.sources.deliveries import IncrementalFiles
from gaugecast.sources.inputs import INPUT_SCHEMAS, read_available_columns, read_input
from gaugecast.sources.tables import Table, TableLayout

# Replaces the null reading_id of a day that was only fetched, so any delivered reading for that day takes precedence.
_MIN_ID_SENTINEL = -(2**63)


def run_tag(job_name: str, now: datetime, *args: object) -> str:
    """Return a deterministic tag for a job's writes. Rerunning with the same time and arguments resumes the job."""
    return f"{job_name}-{as_utc(now):%Y%m%dT%H%M%S%f}-{zlib.crc32(repr(args).encode()):08x}"


@dataclass(frozen=True)
class Workspace:
    """A job's read-only input directory, output directory and configuration.

    ``other_input_dirs`` overrides the input directory for individual tables.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    config: Config = DEFAULTS
    other_input_dirs: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, input_dir: str) -> Workspace:
        """Create a workspace with a temporary output directory that lasts as long as the Spark application."""
        return cls(spark, input_dir, files.create_scratch_dir(spark))

    @property
    def tuned_settings_file(self) -> str:
        """Path where tuning saves the selected hyperparameters for retraining."""
        return f"{self.output_dir}/tuned_settings.json"

    def input(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self._folder_of(name), name)

    def optional_input(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it does not exist.

        A new deployment has no readings, registry or scores yet.
        """
        if files.exists(self.spark, f"{self._folder_of(name)}/{name}.parquet"):
            return self.input(name)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet()

    def deliveries(self, source: str, target: str) -> IncrementalFiles:
        """Return the files of input table ``source`` that have not yet been ingested into output table ``target``."""
        return IncrementalFiles.pending(
            self.spark,
            self._folder_of(source),
            source,
            f"{self.table(target).path}/_receipts",
        )

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return a handle to an output table."""
        return Table(self.spark, f"{self.output_dir}/{name}", layout or LAYOUTS[name])

    def loads(self, only_available_columns: bool = False) -> DataFrame:
        """Return the input readings or, after a merge, the reading history plus any newer unmerged readings."""
        if not (history := self.table("reading_history")).exists():
            read_fn = read_available_columns if only_available_columns else read_input
            return read_fn(
                self.spark, self._folder_of("daily_readings"), "daily_readings"
            )
        merged = history.read().drop("change").fillna({"reading_id": _MIN_ID_SENTINEL})
        if pending_files := self.deliveries("daily_readings", "reading_history"):
            return merged.union(
                filter_newer_deliveries(pending_files.rows(), merged).select(
                    merged.columns
                )
            )
        return merged

    def repeats(self) -> DataFrame:
        """Count each gauge's duplicate dates within a single input load. Merging loads does not reset these counts."""
        return count_duplicates_per_gauge(
            self.optional_input("daily_readings"), "loaded_at"
        )

    def readings(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the latest reading per gauge and day, covering at least the days needed for the date range's features."""
        return get_current_readings(
            prune_to_padded_span(self.loads(), start, end, before=MAX_LOOKBACK, after=1)
        )

    def registry(self, name: str) -> DataFrame:
        """Read ``model_versions`` or ``training_runs`` as the union of the input rows and those written by jobs."""
        input_df = self.optional_input(name)
        output_table = self.table(name)
        return (
            input_df.union(output_table.read().selectExpr(*input_df.columns))
            if output_table.exists()
            else input_df
        )

    def moves(self) -> DataFrame:
        """Return all promotions and rollbacks.

        An input move that arrives after one written by a job is treated as newer, regardless of its source id.
        """
        if not (move_log := self.table("champion_moves")).exists():
            return self.optional_input("champion_moves")
        return move_log.read().unionByName(self.unimported_moves()).drop("delivered_id")

    def unimported_moves(self) -> DataFrame:
        """Return the input moves missing from the output log, with the ids they will be assigned on import."""
        return registry.unimported_moves(
            self.optional_input("champion_moves"), self.table("champion_moves").read()
        )

    def champions(self) -> DataFrame:
        """Return the current champion model for each gauge."""
        return registry.champions(self.registry("model_versions"), self.moves())

    def _folder_of(self, name: str) -> str:
        return self.other_input_dirs.get(name, self.input_dir)
