"""Test language identification against a reference Kneser-Ney implementation and on held-out texts."""

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from gaugecast.llm.kneser_ney import CHARS_PER_BATCH, ORDER, compute_code_lengths
from gaugecast.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from gaugecast.llm.queries import document_languages, read_documents
from tests.llm.corpus import (
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 60, name), name)
    for n, name in enumerate(["north", "south"] * 40)
]


@pytest.fixture(scope="module")
def languages(spark):
    unusable_rows = [
        (None, generate_text(0, 50, "east"), None),
        (900, None, "void"),
        (901, "12 34", "void"),
    ]
    return train_language_models(
        with_clashing_columns(make_documents(spark, TRAINING_ROWS + unusable_rows))
    )


def reference_bits(training_texts: list[str], text: str) -> float:
    def extract_ngrams(doc: str) -> list[str]:
        padded = f"{' ' * (ORDER - 1)}{doc} "
        return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]

    counts = {
        ORDER: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (1 + list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(log2(probability(ngram)) for ngram in extract_ngrams(text))


def test_code_lengths_match_reference_kneser_ney(languages):
    text = generate_text("new", 8) + " sol xyz"
    bits, symbol_counts = compute_code_lengths(
        pa.array([text, f"  {text.upper().replace(' ', ', 7 ')}!"]),
        [languages[0].model],
    )
    expected = reference_bits(
        [doc for _, doc, name in TRAINING_ROWS if name == "north"], text
    )
    assert bits.ravel() == pytest.approx([expected, expected])
    assert symbol_counts.tolist() == [len(text) + 1] * 2


def test_pruned_model_respects_size_limit_and_sums_to_one(spark):
    (language,) = train_language_models(
        make_documents(spark, TRAINING_ROWS[::2]), max_grams=160
    )
    assert len(language.model.grams.hashes) <= 160
    for context in (" ka", "ani", "qqq"):
        packed_context = int.from_bytes(context.encode("utf-16-le"), "little")
        ngrams = np.arange(1 << 16, dtype=np.uint64) << np.uint64(48) | np.uint64(
            packed_context
        )
        assert np.exp2(-language.model.bits(ngrams[1:])).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_edge_case_rows_get_expected_predictions(spark, languages):
    long_text = (generate_text(1, 3000, "south") + " ") * 150
    assert len(long_text) > 2 * CHARS_PER_BATCH
    rows = [
        (1, generate_text("a", 40), "south"),
        (1, generate_text("a", 40), "south"),
        (None, generate_text("b", 4, "south")),
        (3, None),
        (4, ""),
        (5, "12 + 34 = 46 😀"),
        (6, generate_text(2, 100) + " " + long_text),
    ]
    predictions = identify_languages(
        with_clashing_columns(make_documents(spark, rows)), languages
    ).collect()
    assert [language.name for language in languages] == ["north", "south"]
    assert sorted_rows(
        (row.doc_id, row.lang_pred, round(row.score, 3), row.rejected)
        for row in predictions
    ) == sorted_rows(
        [(1, "north", 1.0, False)] * 2
        + [(None, "south", 1.0, False), (6, "south", 1.0, False)]
        + [(n, "und", 0.0, True) for n in (3, 4, 5)]
    )


def test_filter_drops_unknown_languages_and_keeps_known_languages(spark, languages):
    known_rows = [
        (n, generate_text(f"unseen {n}", 1 + n, name))
        for n, name in enumerate(["north", "south"] * 30)
    ]
    unknown_rows = [
        (100, generate_text(0, 40, "east")),
        (101, "qwx zzj hhw " * 20),
        (102, None),
    ]
    docs = with_clashing_columns(make_documents(spark, known_rows + unknown_rows))
    assert sorted_rows(
        filter_known_languages(docs, languages).collect()
    ) == sorted_rows(docs.filter("doc_id < 100").collect())
    prediction = identify_languages(docs, languages).filter("doc_id = 100").first()
    assert prediction.lang_pred in ("north", "south") and 0 <= prediction.score < 0.5


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, [(1, "kata nili", "b"), (2, "kata nili", "a")])
    predictions = identify_languages(docs, train_language_models(docs)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("a", pytest.approx(0.5))
    ] * 2


def test_handles_empty_input_and_empty_model_list(spark, languages):
    assert (
        train_language_models(make_documents(spark, []))
        == train_language_models(make_documents(spark, [(1, "7", "north")]))
        == []
    )
    assert identify_languages(make_documents(spark, []), languages).count() == 0
    predictions = identify_languages(
        make_documents(spark, [(1, "kata"), (2, None)]), []
    )
    assert sorted_rows(
        predictions.select("doc_id", "lang_pred", "rejected").collect()
    ) == [(1, "und", False), (2, "und", True)]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = document_languages(spark, str(sample_dir)).join(
        read_documents(spark, str(sample_dir)), "doc_id"
    )
    held_out = predictions.filter("held_out AND lang_pred != 'und'").collect()
    assert len(held_out) > 50
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in held_out])
        > 0.95
    )


def test_training_uses_one_python_worker_per_task(spark, written_plans):
    texts = spark.range(200).selectExpr(
        "'en' AS lang", "'the river rose on day ' || id AS text"
    )
    train_language_models(texts)
    assert max(plan.count("ArrowEvalPython") for plan in written_plans.values()) == 1
