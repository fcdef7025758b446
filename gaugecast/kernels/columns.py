"""Conversions between Arrow tables and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert columns to a float matrix of shape ``(n_columns, n_rows)``, mapping null to NaN."""
    return np.array([table[column].to_numpy() for column in columns], dtype=float)


def list_lengths(list_array: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or zero for null lists."""
    return np.asarray(list_array.value_lengths().fill_null(0), np.intp)


def to_nullable_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow array, mapping NaN to null."""
    return pa.array(values, from_pandas=True)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str] = ("gauge_id",)
) -> Iterator[pa.Table]:
    """Yield one table per key. The batches must already be sorted by the integer key columns."""

    def iter_key_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.array([batch[key].to_numpy() for key in keys])
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(key_values).any(axis=0)) + 1), len(batch)]
            ):
                yield key_values[:, start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(iter_key_slices(), key=lambda pair: pair[0]):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])
