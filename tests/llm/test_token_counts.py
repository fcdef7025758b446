"""Test that chunked token counting matches tokenizing the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugecast.llm.encoding import tokenizer_file
from gaugecast.llm.queries import document_token_counts, read_documents
from gaugecast.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t.1aé😀𐍈漢▁́",
    "   ",
    " the",
    "ing",
    "'ll",
    "<s>",
    "<|endoftext|>",
    "=" * 9,
]


def make_reference_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(tokenizer_file(name)))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    fuzzed_texts = [
        "".join(random.Random(n).choices(FRAGMENTS, k=20 * n)) for n in range(60)
    ]
    repeated_char_texts = [
        "x" + "a" * 3001,
        "b" + " " * 2500 + "c",
        "=" * 1999,
        "7" * 900,
    ]
    boundary_texts = [
        generate_text(0, 200)[:length]
        for length in (200, 201, 202, 281, 282, 402, 403, 483)
    ]
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + fuzzed_texts + repeated_char_texts + boundary_texts
        ),
        *[(None, generate_text(1, 500))] * 2,
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    reference_count = make_reference_counter(name)
    result = count_tokens(
        docs, tokenizer_file(name), chunk_chars=201, overlap_chars=80
    ).collect()
    assert sorted_rows(row[:3] for row in result) == sorted_rows(
        (n, len((text or "").encode()), reference_count(text)) for n, text in rows
    )
    assert all(row.n_chunks > 10 for row in result if row.doc_id is None)


def test_chunk_overlap_grows_only_when_needed(spark):
    rows = [
        (1, generate_text(1, 300_000)),
        (2, generate_text(2, 6000)[:32_001] + " " * 1500 + generate_text(3, 30_000)),
    ]
    result = (
        count_tokens(make_documents(spark, rows), tokenizer_file("piece_bpe_32k.model"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in result] == [
        make_reference_counter("piece_bpe_32k.model")(text) for _, text in rows
    ]
    assert result[0].n_chunks > 50 and result[1].n_chunks > 1


def test_handles_empty_input_and_rejects_invalid_overlap(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    assert count_tokens(make_documents(spark, []), path).count() == 0
    with pytest.raises(ValueError, match="overlap_chars"):
        count_tokens(make_documents(spark, []), path, chunk_chars=10, overlap_chars=11)


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    reference_count = make_reference_counter("piece_bpe_32k.model")
    expected_counts = [
        (row.doc_id, reference_count(row.text))
        for row in read_documents(spark, str(sample_dir)).collect()
    ]
    result = document_token_counts(spark, str(sample_dir)).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        (doc_id, n, n > 4096) for doc_id, n in expected_counts
    )
