"""Shuffle rows uniformly into exactly sized shards using a hypergeometric communication matrix (Gustedt, 2003).

The matrix specifies how many rows each input partition (sender) sends to each receiver, and is sampled from the
distribution induced by a uniform random permutation. Each partition randomly assigns its rows to receivers, the rows
are exchanged once, and each receiver permutes its own rows. A receiver is a range of slots within one shard, which
avoids sorting a whole shard in a single task.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.frames import wrap_rows_in_struct
from gaugecast.llm.words import lengths_to_offsets
from gaugecast.relational import project
from gaugecast.sources.scratch import materialize


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it. Shard sizes differ by at most one row.

    Assignment ignores row contents, so null, empty, long, tied and duplicate rows need no special handling. Empty input
    produces no rows. Existing ``shard`` or ``slot`` columns are replaced. The input is materialized first to keep its
    partitions stable across task retries; the result is deterministic for the same partitions and seed.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    indexed_df = materialize(
        wrap_rows_in_struct(docs, F.monotonically_increasing_id().alias("origin"))
    )
    # monotonically_increasing_id stores the partition id in the upper bits and the row's index within it in the lower 33.
    indexed_df = project(
        indexed_df,
        "row",
        "origin",
        sender="shiftright(origin, 33)",
        place="origin & (shiftleft(1L, 33) - 1)",
    )
    partition_counts = dict(indexed_df.groupBy("sender").count().collect())
    sender_sizes = np.array(
        [
            partition_counts.get(sender, 0)
            for sender in range(max(partition_counts, default=0) + 1)
        ]
    )

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    receivers_per_shard = ceil(max(len(sender_sizes), shuffle_partitions) / n_shards)
    sizes_by_shard = np.array(
        [
            _split_evenly(size, receivers_per_shard)
            for size in _split_evenly(sender_sizes.sum(), n_shards)
        ]
    )
    receiver_sizes = sizes_by_shard.ravel()
    first_slots = (sizes_by_shard.cumsum(axis=1) - sizes_by_shard).ravel()

    @F.arrow_udf("receiver long, first_slot long")
    def assign_receivers(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def sample_receivers(sender: int) -> np.ndarray:
            sorted_receivers = np.repeat(
                np.arange(len(receiver_sizes)),
                sample_contingency_row(sender_sizes, receiver_sizes, sender, seed),
            )
            return np.random.default_rng([seed, 1, sender]).permutation(
                sorted_receivers
            )

        for batch in batches:
            senders, row_indices = (column.to_numpy() for column in batch)
            receivers = np.empty(len(senders), np.int64)
            for sender in np.unique(senders).tolist():
                receivers[senders == sender] = sample_receivers(sender)[
                    row_indices[senders == sender]
                ]
            yield pa.StructArray.from_arrays(
                [receivers, first_slots[receivers]], ["receiver", "first_slot"]
            )

    assigned_df = indexed_df.select(
        "row", "origin", assign_receivers("sender", "place").alias("to")
    ).select("row", "origin", "to.*")
    slot_expr = f"first_slot + row_number() OVER (PARTITION BY receiver ORDER BY xxhash64({seed}, origin), origin) - 1"
    input_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *input_columns,
        F.expr(f"int(receiver DIV {receivers_per_shard}) AS shard"),
        F.expr(f"{slot_expr} AS slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def sample_contingency_row(
    row_sums: np.ndarray, column_sums: np.ndarray, row_index: int, seed: int
) -> np.ndarray:
    """Sample one row of a random contingency table with the given ``row_sums`` and ``column_sums``.

    The row range is repeatedly bisected, splitting the column sums between the two halves. Each split has its own
    deterministic seed, so all tasks sample the same table without materializing it.
    """
    offsets = lengths_to_offsets(row_sums)
    start = 0
    stop = len(row_sums)
    while stop - start > 1:
        middle = (start + stop) // 2
        rng = np.random.default_rng([seed, 0, start, stop])
        lower_sums = hypergeometric_draw(
            rng, column_sums, offsets[middle] - offsets[start]
        )
        start, stop, column_sums = (
            (start, middle, lower_sums)
            if row_index < middle
            else (middle, stop, column_sums - lower_sums)
        )
    return column_sums


def hypergeometric_draw(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the number drawn from each category.

    NumPy's sampler is limited to a billion items, so this uses binomial sampling and corrects any surplus or shortfall
    the same way. Every step treats items symmetrically, so all subsets of the requested size are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
