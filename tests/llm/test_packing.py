"""Test that packing chooses optimal length buckets, respects the batch token budget and preserves all tokens."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm.packing import (
    find_optimal_buckets,
    pack_documents,
    build_padded_batches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)

SETTINGS = {"max_length": 64, "n_buckets": 4, "batch_tokens": 200}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, generate_text(n, n % 40)) for n in range(10, 150)),
    (None, "no id"),
    (200, generate_text(0, 20_000)),
    *[(201, generate_text(1, 100))] * 2,
]


def total_padding(histogram: dict[int, int], edges: list[int]) -> int:
    return sum(
        n * (min(edge for edge in edges if edge >= length) - length)
        for length, n in histogram.items()
    )


@pytest.fixture(scope="module")
def packed(spark, vocabulary):
    return pack_documents(
        with_clashing_columns(make_documents(spark, ROWS)), vocabulary, **SETTINGS
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_buckets_have_minimal_padding(histogram, n_buckets):
    edges = find_optimal_buckets(histogram, n_buckets)
    candidates = (
        [*lower_edges, max(histogram)]
        for n in range(n_buckets)
        for lower_edges in combinations(histogram, n)
    )
    assert len(edges) <= n_buckets and edges == sorted(set(edges))
    assert total_padding(histogram, edges) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


def test_every_token_is_packed_once(packed, plain_ids):
    expected = [
        (doc_id, start // 64, ids[start : start + 64])
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in ROWS)
        for start in range(0, len(ids), 64)
    ]
    assert sorted_rows(
        (r.doc_id, r.piece, np.frombuffer(r.ids, "<u2").tolist())
        for r in packed.collect()
    ) == sorted_rows(expected)


def test_batches_are_filled_up_to_token_budget(packed):
    rows = packed.collect()
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.bucket_length].append(row.slot)
    histogram = Counter(row.n_tokens for row in rows)
    assert sum(row.n_padding for row in rows) == total_padding(
        histogram, find_optimal_buckets(histogram, 4)
    )
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 200 for (_, length), slots in batches.items())
    partial_batch_buckets = [
        length for (_, length), slots in batches.items() if len(slots) < 200 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    assert len({(row.batch_id, row.doc_id, row.piece) for row in rows}) == len(rows)


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, vocabulary, packed
):
    repacked = pack_documents(
        make_documents(spark, ROWS[::-1]).repartition(5), vocabulary, **SETTINGS
    )
    assert sorted_rows(repacked.collect()) == sorted_rows(packed.collect())


def test_padded_batches_contain_right_padded_sequences(packed, vocabulary):
    matrices = {
        row.batch_id: np.frombuffer(row.ids, "<u2").reshape(
            len(row.lengths), row.bucket_length
        )
        for row in build_padded_batches(packed, vocabulary, pad_id=513).collect()
    }
    for row in packed.collect():
        assert matrices[row.batch_id][row.slot].tolist() == [
            *np.frombuffer(row.ids, "<u2"),
            *[513] * row.n_padding,
        ]


def test_handles_empty_input_and_rejects_invalid_budget(spark, vocabulary):
    assert pack_documents(make_documents(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError, match="batch_tokens"):
        pack_documents(
            make_documents(spark, []), vocabulary, max_length=64, batch_tokens=63
        )
