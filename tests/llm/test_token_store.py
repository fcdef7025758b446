"""Test that token IDs round-trip through the token store unchanged."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm import encoding
from gaugecast.llm.encoding import Encoder, Vocabulary, tokenizer_file
from gaugecast.llm.queries import read_documents, stored_token_ids
from gaugecast.llm.token_store import (
    CorruptStoreError,
    TokenFile,
    read_document,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [*" \t\n\x0b\x1c\x85 aZİΣ'7.́가😀", "'ll", "the", "<|endoftext|>"]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        plain_ids(text) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 30)
    encoder = Encoder(vocabulary)
    for text in (generate_text(n, 20) for n in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)
    assert 0 < len(encoder.known_words) <= 30


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.from_file(path, 1, by_words=True)
    encoder = Encoder(Vocabulary.from_file(path, end_id=70_000))
    assert encoder.encode(pa.array(["a  b\n"]))[0].tolist() == [
        *encoder.tokenizer.encode("a  b\n").ids,
        70_000,
    ]


def test_edge_case_rows_round_trip(spark, tmp_path, vocabulary, plain_ids):
    rows = [
        *((50 - 9 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id"),
        (2, generate_text(0, 200_000)),
    ]
    rows += [(7, "twice"), (7, "twice"), (7, "another text")]
    store_dir = str(tmp_path / "a store")
    write_token_store(
        with_clashing_columns(make_documents(spark, rows)),
        store_dir,
        vocabulary,
        file_bytes=400_000,
    )
    result = read_token_store(spark, store_dir).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in result]
    assert sorted_rows(zip((row.doc_id for row in result), ids)) == sorted_rows(
        (n, plain_ids(text)) for n, text in rows
    )
    assert [row.doc_id for row in result] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in result] == [0, *accumulate(map(len, ids[:-1]))]
    assert read_document(store_dir, 23).tolist() == plain_ids("one")
    with pytest.raises(KeyError):
        read_document(store_dir, 0)
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, rows), store_dir, vocabulary)


def test_store_compresses_with_dictionary_ignores_orphan_files_and_detects_corruption(
    spark, tmp_path, vocabulary, plain_ids
):
    rows = [(n, generate_text(n, 30)) for n in range(600)]
    write_token_store(
        make_documents(spark, rows), str(tmp_path), vocabulary, dictionary_bytes=8192
    )
    files = sorted(tmp_path.glob("*.tokens"))
    bytes_without_dictionary = sum(
        len(zstandard.compress(np.array(plain_ids(text), "<u2").tobytes()))
        for _, text in rows
    )
    assert (
        sum(
            TokenFile(str(tmp_path), file.name).index["n_bytes"].sum() for file in files
        )
        < 0.9 * bytes_without_dictionary
    )

    shutil.copy(files[0], tmp_path / "000000000-of-a-lost-executor.tokens")
    assert read_token_store(spark, str(tmp_path)).count() == 600
    # Simulate a corrupted compression dictionary.
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(CorruptStoreError):
        read_document(str(tmp_path), 5)


def test_handles_empty_input(spark, tmp_path, vocabulary):
    write_token_store(make_documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_sample_corpus_checksums_match_reference(spark, sample_dir, plain_ids):
    expected, offset = [], 0
    for row in read_documents(spark, str(sample_dir)).orderBy("doc_id").collect():
        ids = np.array(plain_ids(row.text), "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_rows(
        stored_token_ids(spark, str(sample_dir)).collect()
    ) == sorted_rows(expected)
