"""Test that source mixing with histogram thresholds selects the same documents as sorting by hash."""

from collections import Counter

import pytest

from gaugecast.llm import frames
from gaugecast.llm.mixing import (
    HASH_BITS,
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from gaugecast.llm.queries import read_documents, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

SOURCES = ["hot", "hot", "b", None, "hot", "é", "Z"]
ROWS = [(n, generate_text(n, n % 23), None, SOURCES[n % 7]) for n in range(400)]


def collect_mix_plan(spark, rows: list[tuple], config: MixConfig = MixConfig()) -> list:
    docs = with_clashing_columns(make_documents(spark, rows))
    return plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), config).collect()


def test_targets_match_hand_computed_values(spark):
    """Splitting 1,500 words 3:1:2:3 caps Z; splitting the other 1,400 1:2:3 caps the null source; the last 800 split 1:2."""
    sizes = {"Z": 50, "a": 350, "é": 300, None: 300}
    plan = collect_mix_plan(
        spark,
        [
            (n, generate_text(n, size), None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    assert [row.target for row in sorted(plan)] == pytest.approx(
        [100, 800 / 3, 1600 / 3, 600]
    )
    assert [row.source_size for row in sorted(plan)] == list(sizes.values())


@pytest.mark.parametrize(("bucket_bits", "broadcast_rows"), [(12, 10_000), (3, 1)])
def test_plan_matches_sampling_in_hash_order(
    spark, monkeypatch, bucket_bits, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    plan_by_doc_id = {
        row.doc_id: row
        for row in collect_mix_plan(spark, ROWS, MixConfig(bucket_bits=bucket_bits))
    }
    hashed_docs = make_documents(spark, ROWS).selectExpr(
        f"shiftrightunsigned(xxhash64(0, doc_id, text), {64 - HASH_BITS})", "*"
    )
    cumulative_sizes = Counter()
    for doc in sorted(hashed_docs.collect()):
        row = plan_by_doc_id[doc.doc_id]
        full_epochs, remainder = divmod(row.target, row.source_size)
        assert row.taken == row.size * (
            full_epochs + (cumulative_sizes[doc.source] + row.size / 2 < remainder)
        )
        cumulative_sizes[doc.source] += row.size


def test_larger_budget_selects_superset_of_smaller_budget(spark):
    small, large, capped = (
        sorted(collect_mix_plan(spark, ROWS, MixConfig(budget)))
        for budget in (0.4, 1.3, 5)
    )
    assert all(
        a.taken <= b.taken <= c.taken == 2 * c.size
        for a, b, c in zip(small, large, capped)
    )
    assert sum(row.taken for row in small) == pytest.approx(
        0.4 * sum(row.size for row in small), abs=5 * 11
    )


def test_edge_case_rows_are_mixed_as_planned(spark):
    rows = [
        *ROWS[:40],
        *((100 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (200, None, None, "void"),
    ]
    rows += [
        (None, generate_text(0, 100_000), None, "long"),
        *[(201, "said again", None, "b")] * 3,
    ]
    plan = collect_mix_plan(spark, rows)
    assert sorted_rows((row.doc_id, row.size) for row in plan) == sorted_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert len({row.copies for row in plan if row.doc_id == 201}) == 1
    docs = with_clashing_columns(make_documents(spark, rows))
    copies = {row.doc_id: row.copies for row in plan}
    mixed = mix_documents(docs.repartition(5), assign_cyclic_weights(docs, (3, 1, 2)))
    assert sorted_rows(mixed.collect()) == sorted_rows(
        row for row in docs.collect() for _ in range(copies[row.doc_id])
    )


def test_source_without_weight_is_not_sampled(spark):
    docs = make_documents(
        spark, [(1, "a b", None, "listed"), (2, "c d", None, "other")]
    )
    weights = spark.createDataFrame(
        [("listed", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    assert sorted_rows(plan_mix(docs, weights).select("doc_id", "taken").collect()) == [
        (1, 4),
        (2, 0),
    ]


def test_handles_empty_input(spark):
    assert collect_mix_plan(spark, []) == []


def test_sample_corpus_mix_meets_targets_within_tolerance(spark, sample_dir):
    plan = (
        source_mix(spark, str(sample_dir))
        .join(read_documents(spark, str(sample_dir)), "doc_id")
        .toPandas()
    )
    sources = plan.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert ((sources.taken - sources.target).abs() <= sources.largest / 2).all()
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
