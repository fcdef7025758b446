"""Test that rows are shuffled uniformly into shards of exact sizes."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm.queries import N_SHARDS, shuffled_shards
from gaugecast.llm.sharding import (
    hypergeometric_draw,
    sample_contingency_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple]:
    return sorted_rows((n % n_shards, n // n_shards) for n in range(n_rows))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 10**12), min_size=1, max_size=7),
    st.integers(1, 6),
    st.integers(0, 99),
)
def test_separately_sampled_contingency_rows_match_marginals(
    row_totals, n_columns, seed
):
    column_totals = np.diff(
        np.linspace(0, sum(row_totals), n_columns + 1).astype(np.int64)
    )
    matrix = np.array(
        [
            sample_contingency_row(np.array(row_totals), column_totals, row_index, seed)
            for row_index in range(len(row_totals))
        ]
    )
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == row_totals
        and (matrix.sum(axis=0) == column_totals).all()
    )


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([2, 3, 4])
    draw_counts = Counter(
        tuple(hypergeometric_draw(rng, population, 4).tolist()) for _ in range(8000)
    )
    for draw, n in draw_counts.items():
        assert n / 8000 == pytest.approx(
            np.prod(list(map(comb, population, draw))) / comb(9, 4), abs=0.02
        )


def test_sharding_assigns_all_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 200_000)),
        *[(9, "again")] * 45,
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).repartition(9, "doc_id")
    sharded = shuffle_into_shards(docs.selectExpr("*", "'old' AS shard"), 7)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sorted_rows(sharded.drop("shard", "slot").collect()) == sorted_rows(
        docs.collect()
    )
    assert sorted_rows(
        sharded.select("shard", "slot").collect()
    ) == expected_shard_positions(len(rows), 7)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def run_shuffle(seed: int):
        return (
            shuffle_into_shards(spark.range(0, 20_000, 1, 8), 2, seed)
            .orderBy("shard", "slot")
            .toPandas()
        )

    result = run_shuffle(1)
    histogram = np.histogram2d(result.id, result.index, bins=16)[0]
    assert 150 < ((histogram - histogram.mean()) ** 2 / histogram.mean()).sum() < 310
    assert (result.id.diff() > 0).mean() == pytest.approx(0.5, abs=0.01)
    assert result.equals(run_shuffle(1)) and not result.equals(run_shuffle(2))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(50), 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(17))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    sharded = shuffle_into_shards(
        make_documents(spark, [(n, "text") for n in range(n_rows)]), 5
    )
    assert sorted_rows(
        sharded.select("shard", "slot").collect()
    ) == expected_shard_positions(n_rows, 5)


def test_sample_corpus_is_evenly_sharded(spark, sample_dir):
    rows = shuffled_shards(spark, str(sample_dir)).collect()
    assert sorted_rows(
        (row.shard, row.slot) for row in rows
    ) == expected_shard_positions(len({row.doc_id for row in rows}), N_SHARDS)
