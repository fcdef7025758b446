"""Build word shingle sets in a global order of ascending frequency.

Documents are hash-partitioned into blocks. Each block sends its distinct shingles to buckets for counting and gets back
their corpus-wide frequency levels. Each shingle is therefore shuffled once per block rather than once per document, and
nothing is broadcast. A shingle unique to one set cannot contribute to an intersection, so it is counted but dropped.
"""

from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.words import (
    segments_to_binary,
    lengths_to_offsets,
    factorize,
    split_words,
)
from gaugecast.relational import derive_columns

# An ordered shingle is packed into a long: frequency level in the high bits, hash in the low HASH_BITS bits.
HASH_BITS = 57
BLOCKS_PER_TASK = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold_percent: int, block_bytes: int
) -> DataFrame:
    """Convert rows of ``member`` and ``text`` into one row per distinct shingle set per block.

    Each row has the set's ``digest``, its size ``n_shingles``, its ``members``, and the ``shingles`` it shares with
    other sets, in global order. ``shingles`` is null if under ``threshold_percent`` are shared, which rules out a match.

    Similar sets of equal size that differ only in their unique shingles, such as documents from one template, match
    the same other sets. They get the same digest, as exact duplicates do.
    """

    def bucket_block(block: pa.Table) -> pa.Table:
        return _bucket_shingles(block, width, n_blocks)

    def order_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _order_by_frequency(block, frequencies, width, threshold_percent)

    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(ceil(n_bytes / block_bytes), spark.sparkContext.defaultParallelism)
    n_tasks = max(
        ceil(n_blocks / BLOCKS_PER_TASK),
        min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    blocks = derive_columns(
        texts, block=f"pmod(xxhash64(member), {n_blocks})"
    ).repartition(n_tasks, "block")
    partial_counts = blocks.groupBy("block").applyInArrow(
        bucket_block, "sender long, bucket long, tags binary, counts binary"
    )
    buckets = partial_counts.repartition(n_tasks, "bucket").groupBy("bucket")
    frequencies = buckets.applyInArrow(
        _compute_frequency_levels, "sender long, bucket long, levels binary"
    ).repartition(n_tasks, "sender")
    member_type = texts.schema["member"].dataType.simpleString()
    schema = f"digest binary, n_shingles long, members array<{member_type}>, shingles array<long>"
    return (
        blocks.groupBy("block")
        .cogroup(frequencies.groupBy("sender"))
        .applyInArrow(order_block, schema)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that a short one still produces a full shingle.
    starts = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.ids)) + width * words.owners] = word_hashes[words.ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return [
        _deduplicate_hashes(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


@dataclass(frozen=True)
class _BlockSets:
    """A block's distinct shingle sets and their row indices, both keyed by digest."""

    sets: dict[bytes, np.ndarray]
    rows: dict[bytes, list[int]]

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_BlockSets":
        block_sets = cls({}, defaultdict(list))
        for row, hashes in enumerate(
            compute_shingle_sets(block["text"].combine_chunks(), width)
        ):
            digest = xxhash.xxh3_128_digest(hashes)
            block_sets.sets[digest] = hashes
            block_sets.rows[digest].append(row)
        return block_sets

    def all_hashes(self) -> np.ndarray:
        return np.concatenate(list(self.sets.values()))


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _bucket_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Bucket shingle counts by the high 32 hash bits and tag them with the low 32. Collisions only inflate counts."""
    hashes, counts = np.unique(
        _BlockSets.of(block, width).all_hashes(), return_counts=True
    )
    buckets, sizes = np.unique(
        (hashes >> _HALF_HASH_BITS) * np.uint64(n_buckets) >> _HALF_HASH_BITS,
        return_counts=True,
    )
    return pa.table(
        {
            "sender": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "tags": segments_to_binary(
                hashes.astype(np.uint32), lengths_to_offsets(sizes)
            ),
            "counts": segments_to_binary(
                counts.clip(max=255).astype(np.uint8), lengths_to_offsets(sizes)
            ),
        }
    )


def _compute_frequency_levels(reports: pa.Table) -> pa.Table:
    """Compute each shingle's frequency level as ``ceil(log2(count))``. Level 0 means it occurs in only one set."""
    _, tag_codes = factorize(_concat_binary_column(reports["tags"], np.uint32))
    levels = np.ceil(
        np.log2(
            np.bincount(tag_codes, _concat_binary_column(reports["counts"], np.uint8))
        )
    ).astype(np.uint8)
    packed_levels = segments_to_binary(
        levels[tag_codes],
        lengths_to_offsets(pc.binary_length(reports["counts"]).to_numpy()),
    )
    return reports.select(["sender", "bucket"]).append_column("levels", packed_levels)


def _order_by_frequency(
    block: pa.Table, frequencies: pa.Table, width: int, threshold_percent: int
) -> pa.Table:
    block_sets = _BlockSets.of(block, width)
    _, inverse_indices = np.unique(block_sets.all_hashes(), return_inverse=True)
    levels = _concat_binary_column(frequencies.sort_by("bucket")["levels"], np.uint8)[
        inverse_indices
    ]
    sizes = [len(hashes) for hashes in block_sets.sets.values()]

    def get_shared_shingles(
        hashes: np.ndarray, shingle_levels: np.ndarray
    ) -> np.ndarray | None:
        if 100 * np.count_nonzero(shingle_levels) < max(
            threshold_percent * len(hashes), 1
        ):
            return None
        sort_keys = shingle_levels.astype(np.int64) << HASH_BITS | (
            hashes >> np.uint64(64 - HASH_BITS)
        ).astype(np.int64)
        return _deduplicate_hashes(sort_keys[shingle_levels > 0])

    def canonicalize_digest(
        digest: bytes, size: int, shared: np.ndarray | None
    ) -> bytes:
        meets_threshold = shared is not None and 100 * len(
            shared
        ) >= threshold_percent * (2 * size - len(shared))
        return xxhash.xxh3_128_digest(shared, seed=size) if meets_threshold else digest

    members = (
        block["member"]
        .combine_chunks()
        .take([row for rows in block_sets.rows.values() for row in rows])
    )
    # The output schema declares nullable fields, regardless of the input's nullability.
    members = pa.StructArray.from_arrays(members.flatten(), members.type.names)
    shingles = list(
        map(
            get_shared_shingles,
            block_sets.sets.values(),
            np.split(levels, lengths_to_offsets(sizes)[1:-1]),
        )
    )
    return pa.table(
        {
            "digest": list(map(canonicalize_digest, block_sets.sets, sizes, shingles)),
            "n_shingles": sizes,
            "members": pa.ListArray.from_arrays(
                lengths_to_offsets([len(rows) for rows in block_sets.rows.values()]),
                members,
            ),
            "shingles": pa.array(shingles, pa.list_(pa.int64())),
        }
    )


def _concat_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
