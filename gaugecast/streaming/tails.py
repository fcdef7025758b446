"""Bounded per-gauge state, stored in the ``tail`` column of a stream's output table.

A stateful operator keyed by gauge would route all rows for a hot key through one task. To avoid that skew, each batch
is reduced to its latest rows with partial aggregation before being merged with the stored state. An evicted row can
never re-enter a tail, because newer rows can be updated but not deleted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugecast.relational import GAUGE_KEYS
from gaugecast.sources.tables import Table


def tail_entry_expr(df: DataFrame) -> str:
    """Return a SQL expression for a tail entry: a struct of all columns except ``gauge_id``."""
    return (
        f"struct({', '.join(column for column in df.columns if column != 'gauge_id')})"
    )


def compute_updated_tails(
    table: Table, batch: DataFrame, select_latest: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the updated tail rows for each gauge in the batch. ``select_latest`` selects the rows to retain."""
    incoming = select_latest(batch)
    if not table.exists():
        return incoming
    existing = (
        table.read()
        .join(incoming, GAUGE_KEYS, "left_semi")
        .selectExpr("gauge_id", "inline(tail)")
    )
    return select_latest(existing.unionByName(incoming))
