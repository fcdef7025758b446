"""Test text statistics against a pure Python reference, and adaptive quality limits per stratum."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm import frames
from gaugecast.llm.quality import (
    COUNT_COLUMNS,
    _count_batch,
    compute_adaptive_limits,
    filter_by_quality,
    compute_text_stats,
    evaluate_quality,
    build_signal_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def symbol_heavy_text(seed: object) -> str:
    return generate_text(seed, 80).replace(" ", "# ", 40)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é😀#|\n\t\r\x0b\x1c ", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_python_reference(texts):
    counts = _count_batch(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS[:-1]) for row in counts] == [
        reference_counts(text) for text in texts
    ]


def test_base_rules_handle_edge_cases_and_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(100)]
    half_repeated = unique_words[:25] * 2 + unique_words[25:75]
    over_half_repeated = unique_words[:25] * 2 + unique_words[25:74]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            half_repeated,
            over_half_repeated,
        )
    ]
    rows = [
        *enumerate(boundary_texts + EDGE_CASE_TEXTS),
        (None, generate_text(1, 300_000)),
        (1, boundary_texts[1]),
    ]
    result = evaluate_quality(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    assert sorted_rows(row[:6] for row in result) == sorted_rows(
        (n, *reference_counts(text)) for n, text in rows
    )
    assert {row.doc_id for row in result if not row.base_failed} == {1, 2, None}
    assert not any(row.kept and row.base_failed for row in result)


@pytest.mark.parametrize("broadcast_rows", [10_000, 1])
def test_limits_adapt_to_language_and_source(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [(n, generate_text(n, 80), "north", "news") for n in range(240)]
    rows += [(n, symbol_heavy_text(n), None, None) for n in range(240, 300)]
    noisy_doc_strata = {
        1000: ("north", "news"),
        1001: (None, None),
        1002: ("north", "too small"),
        1003: (None, "too small"),
        1004: ("too small", "news"),
    }
    docs = with_clashing_columns(
        make_documents(
            spark,
            rows
            + [
                (n, symbol_heavy_text(n), *stratum)
                for n, stratum in noisy_doc_strata.items()
            ],
        )
    )
    rejected = (
        evaluate_quality(docs)
        .filter("NOT kept")
        .select("doc_id", "failed_signals")
        .collect()
    )
    assert sorted_rows(rejected) == [(n, ["symbols"]) for n in (1000, 1002, 1004)]


def test_merged_sketches_give_same_limits_as_full_dataset(spark):
    rows = [(n, generate_text(n, 60 + n), "north", "news") for n in range(60)] + [
        (60, symbol_heavy_text(0), "north", "news")
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    merged = build_signal_sketches(
        compute_text_stats(docs.filter("doc_id < 20"))
    ).union(build_signal_sketches(compute_text_stats(docs.filter("doc_id >= 20"))))
    limits = compute_adaptive_limits(merged)
    assert (
        limits.collect()
        == compute_adaptive_limits(
            build_signal_sketches(compute_text_stats(docs))
        ).collect()
    )
    assert sorted_rows(filter_by_quality(docs, limits).collect()) == sorted_rows(
        docs.filter("doc_id < 60").collect()
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).count() == 0
