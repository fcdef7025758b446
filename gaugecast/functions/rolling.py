"""Rolling statistics without sliding window frames.

Spark re-aggregates a sliding frame for every row, which makes wide frames the most expensive part of a feature
build. This module builds windows from lags instead: rows are aggregated into small blocks, and longer windows
combine full blocks with the remaining rows. Unlike differencing cumulative sums, this loses no precision after an
outlier, and a null propagates only to the windows that contain it.
"""

import re
from collections.abc import Callable, Iterable
from functools import cache

from gaugecast.functions.windows import rolling_count_if

_STEP_COLUMN_PATTERN = re.compile(r"\b_rolling_\d+\b")


class RollingStatistics:
    """Builder for trailing-window expressions. They reference helper columns defined by ``steps_for``."""

    def __init__(self, series: str, block: int):
        self._series, self._block = series, block
        self._names: dict[str, str] = {}

    def lag(self, value: str, offset: int) -> str:
        """Return the value ``offset`` rows earlier, or later if ``offset`` is negative."""
        return (
            self._column(f"lag({value}, {offset}) OVER ({self._series})")
            if offset
            else f"({value})"
        )

    def total(self, value: str, n_rows: int) -> str:
        """Return the rolling sum."""
        return self._column(
            " + ".join(
                self._parts(n_rows, value, lambda: self.total(value, self._block))
            )
        )

    def mean(self, value: str, n_rows: int) -> str:
        """Return the rolling mean."""
        return f"({self.total(value, n_rows)} / {n_rows})"

    def extreme(self, function: str, value: str, n_rows: int) -> str:
        """Return the rolling minimum (``least``) or maximum (``greatest``)."""
        parts = self._parts(
            n_rows, value, lambda: self.extreme(function, value, self._block)
        )
        return self._column(
            f"if({self.total(value, n_rows)} IS NULL, NULL, {function}({', '.join(parts)}))"
        )

    def deviation(self, value: str, n_rows: int) -> str:
        """Return the rolling sample standard deviation, which is exactly zero when all values are equal."""
        all_equal = f"{self.extreme('least', value, n_rows)} = {self.extreme('greatest', value, n_rows)}"
        return (
            f"if({all_equal}, 0D, sqrt({self._squares(value, n_rows)} / {n_rows - 1}))"
        )

    def is_unbroken(self, value: str, n_rows: int) -> str:
        """Check whether the window has all ``n_rows`` rows and contains no nulls."""
        return self._column(
            f"{rolling_count_if(f'{value} IS NOT NULL', n_rows - 1, series=self._series)} = {n_rows}"
        )

    def steps_for(self, expressions: Iterable[str]) -> list[dict[str, str]]:
        """Return the helper columns the expressions need, grouped into steps that depend only on earlier steps."""
        definitions = {name: sql for sql, name in self._names.items()}
        steps: list[dict[str, str]] = []

        @cache
        def assign_step(name: str) -> int:
            step = 1 + max(
                map(assign_step, _STEP_COLUMN_PATTERN.findall(definitions[name])),
                default=-1,
            )
            steps.extend({} for _ in range(len(steps), step + 1))
            steps[step][name] = definitions[name]
            return step

        for name in _STEP_COLUMN_PATTERN.findall(" ".join(expressions)):
            assign_step(name)
        return steps

    def _squares(self, value: str, n_rows: int) -> str:
        """Return the sum of squared deviations from the mean, as within-block plus between-block terms."""
        means = self._parts(n_rows, value, lambda: self.mean(value, self._block))
        ss_within = self._parts(n_rows, None, lambda: self._squares(value, self._block))
        sizes = [self._block] * len(ss_within) + [1] * len(means)
        ss_between = [
            f"{size} * pow({mean} - {self.mean(value, n_rows)}, 2)"
            for size, mean in zip(sizes, means)
        ]
        return self._column(" + ".join(ss_within + ss_between))

    def _parts(
        self, n_rows: int, row_expr: str | None, build_block_expr: Callable[[], str]
    ) -> list[str]:
        """Return one lagged expression per full block in the window, followed by one per remaining row."""
        covered_rows = n_rows - n_rows % self._block if n_rows > self._block else 0
        block_exprs = [
            self.lag(build_block_expr(), offset)
            for offset in range(0, covered_rows, self._block)
        ]
        return block_exprs + [
            self.lag(row_expr, offset)
            for offset in range(covered_rows, n_rows)
            if row_expr
        ]

    def _column(self, sql: str) -> str:
        return self._names.setdefault(sql, f"_rolling_{len(self._names)}")
