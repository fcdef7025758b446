"""Crash-safe, file-based tables with atomic commits.

Each write goes to a new numbered directory under the table path and is committed once Spark writes its ``_SUCCESS``
marker. A table consists of its latest ``full`` commit plus the subsequent ``more`` commits. Readers therefore never
see partial writes, an upsert writes only its own rows, and no files are overwritten or deleted.

Tables that grow over time are partitioned by period within each commit. Date range reads prune partitions, only
partitions affected by an upsert are merged, and a ``part`` commit replaces only the partitions it contains.

A write can have a tag, such as a run time or micro-batch ID, which acts as an idempotency key: repeating the write
returns the rows originally committed. This lets a restarted job skip completed steps.

Keyed tables do not support concurrent writers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugecast.functions.dates import in_date_range
from gaugecast.relational import derive_columns, latest_per_key
from gaugecast.session import in_memory_window_buffer
from gaugecast.sources import files

DELETED_COLUMN = "_deleted"
UPSERTS_BEFORE_COMPACTION = 16
# Partition by year from this year on. Earlier dates are rarely revised or read alone, so they are grouped by decade.
FIRST_YEARLY_PERIOD = 2020


def period_expr(date_col: str) -> str:
    """Return a SQL expression for the first year of the period containing a date.

    Callers can precompute it as ``_period``. If the rows are already sorted by it, the write avoids a sort.
    """
    year = f"coalesce(year({date_col}), 0)"
    return f"if({year} < {FIRST_YEARLY_PERIOD}, {year} div 10 * 10, {year})"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, upsert key and storage layout.

    Rows with the same key are ranked by the ``precedence`` expressions, if any, and then by last-write-wins.
    ``dated_by`` is the date column used to partition by period; in a keyed table it must be part of the key.
    An unkeyed table can instead set ``partitions``, which maps custom partition columns to their expressions.
    """

    schema: str
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    dated_by: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Commit(NamedTuple):
    """A commit directory, named ``<number>-<kind>-<tag>``."""

    number: int
    kind: str
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> Commit:
        number, kind, tag = path.rpartition("/")[2].split("-", 2)
        return cls(int(number), kind, tag, path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass
class Table:
    """A table stored as a sequence of commits under a path."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents and return the committed rows."""
        return self._write(rows, "full", tag)

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append to a log table and return the committed rows."""
        return self._write(rows, "more", tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Upsert rows, one per key, and return the committed rows. Setting ``_deleted`` to true deletes the key."""
        if not self.layout.keys:
            raise ValueError(f"{self.path} has no key to upsert by")
        self.compact(UPSERTS_BEFORE_COMPACTION)
        return self._write(rows, "more", tag)

    def compact(self, max_commits: int = 1) -> None:
        """Compact each period that spans more than ``max_commits`` commits into a single directory."""
        if fragmented := [
            paths
            for paths in self._stacks(self._live_writes()).values()
            if len(paths) > max_commits
        ]:
            self._write(
                self._merged(fragmented), "part" if self.layout.dated_by else "full", ""
            )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the current snapshot (empty if never written), or an inclusive date range if date-partitioned."""
        period_paths = self._stacks(self._live_writes())
        if not (start or end):
            return self._merged(period_paths.values())
        min_period = max(
            (period for period in period_paths if start and period <= start.year),
            default=0,
        )
        selected = [
            paths
            for period, paths in period_paths.items()
            if min_period <= period <= (end or date.max).year
        ]
        return self._merged(selected).filter(
            in_date_range(self.layout.dated_by, start, end)
        )

    def read_through(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read a keyed table, applying ``transform`` before merging commits to reduce or avoid the shuffle.

        The transform may filter or repartition rows, but must treat all rows with the same key identically.
        """
        df = transform(
            self._scan(
                path
                for paths in self._stacks(self._live_writes()).values()
                for path in paths
            )
        )
        return self._visible(
            latest_per_key(df, self.layout.keys, *self.layout.precedence, "_write_no")
        )

    def tagged(self, tag: str) -> DataFrame | None:
        """Return the rows written with a tag, or ``None`` if that write has not been committed."""
        commits = self.finished_writes(tag)
        return self._merged(self._stacks(commits).values()) if commits else None

    def with_all_columns(self, rows: DataFrame) -> DataFrame:
        """Add any schema columns missing from ``rows`` as nulls."""
        return derive_columns(
            rows,
            **{name: "NULL" for name in self._schema.names if name not in rows.columns},
        )

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self.finished_writes())

    def finished_writes(self, tag: str = "*") -> list[Commit]:
        """List completed commits, oldest first, optionally filtered by tag."""
        markers = files.glob_paths(
            self.spark, self.path, f"{'[0-9]' * 8}-????-{tag}/_SUCCESS"
        )
        return sorted(Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers)

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need. A retention policy may delete them once their run ends."""
        active = self._live_writes()
        in_use = {
            path.partition("/period=")[0]
            for paths in self._stacks(active).values()
            for path in paths
        }
        older_paths = [
            commit.path
            for commit in self._started_writes()
            if active and commit.number < active[-1].number
        ]
        return [path for path in older_paths if path not in in_use]

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.layout.schema)

    def _started_writes(self) -> list[Commit]:
        return sorted(
            Commit.at(path)
            for path in files.glob_paths(self.spark, self.path, "[0-9]*-*-*")
        )

    def _live_writes(self) -> list[Commit]:
        commits = self.finished_writes()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind == "full"),
                default=0,
            ) :
        ]

    def _stacks(self, commits: list[Commit]) -> dict[int, list[str]]:
        """Map each period to its directories, oldest first. A table without ``dated_by`` has a single period."""
        if not self.layout.dated_by:
            return {0: [commit.path for commit in commits]}
        period_paths = defaultdict(list)
        for commit in commits:
            for path in files.glob_paths(self.spark, commit.path, "period=*"):
                period = int(path.rpartition("=")[2])
                period_paths[period] = (
                    [path] if commit.kind == "part" else [*period_paths[period], path]
                )
        return period_paths

    def _merged(self, path_groups: Collection[list[str]]) -> DataFrame:
        """Merge commits on read, deduplicating only upserted keys and passing all other rows through."""
        keys = list(self.layout.keys)
        precedence = self.layout.precedence
        updated_groups = [paths for paths in path_groups if keys and len(paths) > 1]
        df = self._scan(
            path
            for paths in path_groups
            if paths not in updated_groups
            for path in paths
        )
        if updated_groups:
            base = self._scan(paths[0] for paths in updated_groups)
            candidates = changes = self._scan(
                path for paths in updated_groups for path in paths[1:]
            )
            if precedence:
                candidates = changes.unionByName(base.join(changes, keys, "left_semi"))
            if precedence or max(map(len, updated_groups)) > 2:
                candidates = latest_per_key(candidates, keys, *precedence, "_write_no")
            df = df.unionByName(base.join(changes, keys, "left_anti")).unionByName(
                candidates
            )
        return self._visible(df)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        schema = self.layout.schema + (
            f", _write_no BIGINT, {DELETED_COLUMN} BOOLEAN" if self.layout.keys else ""
        )
        escaped_paths = [files.escape_glob(path) for path in paths]
        return self.spark.read.load(
            escaped_paths, self.layout.file_format, schema, **self.layout.options
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(
                "_write_no", DELETED_COLUMN
            )
            if self.layout.keys
            else rows
        )

    def _write(self, rows: DataFrame, kind: str, tag: str) -> DataFrame:
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        if tag and (existing := self.tagged(tag)) is not None:
            return existing
        commit_number = 1 + max(
            (commit.number for commit in self._started_writes()), default=0
        )
        commit = Commit.at(f"{self.path}/{commit_number:08d}-{kind}-{tag}")
        partitions = self.layout.partitions
        columns = [
            f"CAST({partitions.get(column.name, column.name)} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self._schema
        ]
        if self.layout.keys:
            columns += [
                f"{commit_number}L AS _write_no",
                *({DELETED_COLUMN} & set(rows.columns)),
            ]
        if date_col := self.layout.dated_by:
            columns.append(
                f"{'_period' if '_period' in rows.columns else period_expr(date_col)} AS period"
            )
        partition_cols = ["period"] if date_col else list(partitions)
        writer = rows.selectExpr(*columns).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with in_memory_window_buffer(rows.sparkSession):
            writer.save(
                commit.path,
                self.layout.file_format,
                partitionBy=partition_cols or None,
                **self.layout.options,
            )
        return self._merged(self._stacks([commit]).values())
