"""Pack sequences into token-budgeted batches, using length buckets that minimize padding."""

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.encoding import Encoder, Vocabulary, broadcast_encoder
from gaugecast.llm.words import segments_to_binary, lengths_to_offsets, slice_by_bytes
from gaugecast.relational import aggregate, derive_columns, project
from gaugecast.sources.scratch import materialize

TOKENS_PER_BLOCK = 16 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` and assign every resulting sequence to a batch and slot.

    Each document, including its EOS token, becomes one sequence, or is split into several if it exceeds ``max_length``;
    nothing is truncated. Sequences go to the smallest bucket that fits. Each bucket is shuffled using ``seed`` and split
    into batches of at most ``batch_tokens`` tokens including padding; only its last batch may be partial.

    Returns one row per sequence: ``batch_id``, ``slot``, ``bucket_length``, ``doc_id``, ``piece``, ``n_tokens``,
    ``n_padding`` and ``ids`` (the unpadded token ids, serialized as the vocabulary's ``id_type``). Null or empty text
    yields only the EOS token, and ``doc_id`` may be null. Duplicate rows are retained and spread out within their bucket.
    The result is independent of input partitioning, and empty input produces no rows.
    """
    if batch_tokens < max_length:
        raise ValueError("batch_tokens must hold a sequence of max_length")
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    encoded_df = project(docs, doc_id="bigint(doc_id)", text="text").mapInArrow(
        lambda batches: _encode_sequences(batches, get_encoder(), max_length),
        "doc_id long, piece long, n_tokens long, ids binary",
    )
    sequences_df = materialize(
        derive_columns(encoded_df, draw=f"xxhash64({seed}, doc_id, piece, ids)")
    )
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_buckets(histogram, n_buckets) or [max_length]

    bucket_counts = np.bincount(
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
        len(boundaries),
    )
    rows_per_batch = [batch_tokens // boundary for boundary in boundaries]
    batch_offsets = lengths_to_offsets(
        [ceil(n / batch_size) for n, batch_size in zip(bucket_counts, rows_per_batch)]
    ).tolist()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(
        shuffle_partitions, ceil((bucket_counts * boundaries).max() / TOKENS_PER_BLOCK)
    )

    bucketed_df = sequences_df.withColumn(
        "bucket",
        sum((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
    )
    bucket_lookups = {
        "bucket_length": boundaries,
        "batch_rows": rows_per_batch,
        "first_batch": batch_offsets,
    }
    positioned_df = _assign_bucket_positions(bucketed_df, n_blocks).withColumns(
        {
            name: F.lit(values)[F.col("bucket")]
            for name, values in bucket_lookups.items()
        }
    )
    return positioned_df.selectExpr(
        "first_batch + place DIV batch_rows AS batch_id",
        "int(place % batch_rows) AS slot",
        "bucket_length",
        "doc_id",
        "piece",
        "n_tokens",
        "bucket_length - n_tokens AS n_padding",
        "ids",
    )


def build_padded_batches(
    packed_df: DataFrame, vocabulary: Vocabulary, pad_id: int = 0
) -> DataFrame:
    """Return one row per batch with ``doc_ids``, ``lengths`` and ``ids`` (the padded token matrix as bytes)."""
    pad_bytes = np.array([pad_id], vocabulary.id_type).tobytes()
    rows_expr = "array_sort(collect_list(struct(slot, doc_id, n_tokens, ids)))"
    padded_expr = (
        f"hex(rpad(r.ids, bucket_length * {len(pad_bytes)}, X'{pad_bytes.hex()}'))"
    )
    return project(
        aggregate(packed_df, ["batch_id", "bucket_length"], rows=rows_expr),
        "batch_id",
        "bucket_length",
        doc_ids="rows.doc_id",
        lengths="rows.n_tokens",
        ids=f"unhex(array_join(transform(rows, r -> {padded_expr}), ''))",
    )


def find_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket lengths that minimize total padding for a sequence length histogram."""
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    n_buckets = min(n_buckets, len(lengths))
    # cost[b, j] is the minimum padded size of the j shortest lengths in b buckets; the last bucket starts at split[b, j].
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    split = np.zeros(cost.shape, np.int64)
    cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        split[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = split[bucket, end]
    return boundaries[::-1]


def _assign_bucket_positions(bucketed_df: DataFrame, n_blocks: int) -> DataFrame:
    """Assign zero-based positions within each bucket, windowing by block so no task processes a whole bucket."""
    blocked_df = derive_columns(bucketed_df, block=f"pmod(draw, {n_blocks})")
    sizes_df = aggregate(blocked_df, ["bucket", "block"], n="count(*)")
    offsets_df = project(
        sizes_df,
        "bucket",
        "block",
        start="sum(n) OVER (PARTITION BY bucket ORDER BY block) - n",
    )
    window = "OVER (PARTITION BY bucket, block ORDER BY draw)"
    ranked_df = derive_columns(
        blocked_df.join(offsets_df, ["bucket", "block"]),
        copy=f"row_number() {window} - rank() {window}",
    )
    return derive_columns(
        ranked_df,
        place="start + row_number() OVER (PARTITION BY bucket, block ORDER BY copy, draw) - 1",
    )


def _encode_sequences(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        ids, doc_offsets = encoder.encode(docs["text"])
        n_pieces = -(-np.diff(doc_offsets) // max_length)
        doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        )
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * max_length, len(ids)
        )
        columns = [
            docs["doc_id"].take(doc_indices),
            piece_indices,
            np.diff(piece_offsets),
            segments_to_binary(ids, piece_offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "n_tokens", "ids"])
