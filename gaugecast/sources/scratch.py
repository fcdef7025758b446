"""Materialize intermediate results as tables in the shared directory so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame

from gaugecast.session import in_memory_window_buffer, with_default_conf
from gaugecast.sources.files import escape_glob, create_scratch_dir, temp_scratch_dir

Materializer = Callable[[DataFrame], DataFrame]

# Small row groups bound reader memory usage regardless of row size.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Upstream shuffle files are no longer needed once the table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. The table is deleted when the application exits."""
    return _write_and_read_back(
        frame, f"{create_scratch_dir(frame.sparkSession)}/table"
    )


@contextmanager
def temp_tables(beside: DataFrame) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = count()
    with temp_scratch_dir(beside.sparkSession) as scratch_dir:
        yield lambda frame: _write_and_read_back(
            frame, f"{scratch_dir}/{next(table_ids)}"
        )


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    with in_memory_window_buffer(frame.sparkSession), with_default_conf(
        frame.sparkSession, _SHUFFLE_CLEANUP_CONF, exclusive=False
    ):
        frame.write.options(**_PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))
