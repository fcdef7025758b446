"""Track which of an input table's files have been ingested into an output table.

Rows arrive late and out of order, so new data is detected by file rather than by ID or date. A file is marked as
processed only after processing completes, so an interrupted job picks it up again on restart.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugecast.sources import files
from gaugecast.sources.inputs import INPUT_SCHEMAS


@dataclass(frozen=True)
class IncrementalFiles:
    """An input table's unprocessed files, keyed by fingerprint (path, size and modification time).

    ``ledger`` is the directory of manifests listing processed files. An instance is falsy if there are no new files.
    """

    spark: SparkSession
    name: str
    path: str
    ledger: str
    new_files: dict[str, str]

    @classmethod
    def pending(
        cls, spark: SparkSession, input_dir: str, name: str, ledger: str
    ) -> IncrementalFiles:
        """Find the files not yet recorded in the ledger. An overwritten file counts as new."""
        path = f"{input_dir}/{name}.parquet"
        manifests = files.glob_paths(spark, ledger, "*.txt")
        processed = {
            line
            for manifest in manifests
            for line in files.read_text(spark, manifest).splitlines()
        }
        available = {
            f"{file}\t{size}\t{mtime}": file
            for file, size, mtime in files.list_data_files(spark, path)
        }
        return cls(
            spark,
            name,
            path,
            ledger,
            {key: available[key] for key in sorted(available.keys() - processed)},
        )

    def __bool__(self) -> bool:
        return bool(self.new_files)

    @property
    def tag(self) -> str:
        """A deterministic identifier for this set of files."""
        return (
            "files-"
            + hashlib.sha256("\n".join(self.new_files).encode()).hexdigest()[:16]
        )

    def rows(self) -> DataFrame:
        """Read the new files into a DataFrame."""
        paths = [files.escape_glob(file) for file in self.new_files.values()]
        reader = self.spark.read.schema(INPUT_SCHEMAS[self.name])
        is_directory = files.is_directory(self.spark, self.path)
        return (
            reader.option("basePath", self.path) if is_directory else reader
        ).parquet(*paths)

    def acknowledge(self) -> None:
        """Mark the new files as processed by writing a manifest to the ledger."""
        files.write_text(
            self.spark, f"{self.ledger}/{self.tag}.txt", "\n".join(self.new_files)
        )
