"""Predefined queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

A query that wraps a job runs it in a temporary workspace and returns the job's output. To persist the output tables,
call the job in ``gaugecast.plans`` or ``gaugecast.streaming`` with your own workspace.

Each ``*_sql`` module is a DuckDB reference implementation of the matching query module, written for simplicity rather
than scale. The tests compare their results.
"""

from datetime import UTC, datetime

# Default as-of time for queries. No result depends on the wall clock.
REPORT_TIME = datetime(2026, 9, 1, 6, tzinfo=UTC)
