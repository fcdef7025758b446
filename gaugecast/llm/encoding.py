"""Load tokenizer files and encode texts to token ids on executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugecast.llm.words import lengths_to_offsets, sum_segments, split_words

REMEMBERED_WORDS = 2_000_000

_WORDS_PER_BATCH = 2_000
_SPACING_PROBE = " It's  one\ttwo,\r\n\nthree 45 "


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer definition and encoding settings. Serialized to executors, so they need no tokenizer files."""

    definition: str
    end_id: int
    id_type: str
    by_words: bool

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_words: bool = False
    ) -> Vocabulary:
        """Read a tokenizer's JSON file. ``end_id`` is the token appended to every document.

        Set ``by_words`` for a tokenizer that drops whitespace and never merges across it. An encoder then tokenizes
        each distinct word only once, which gives the same ids several times faster.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = load_tokenizer(definition)
        text_encoding = tokenizer.encode(_SPACING_PROBE, add_special_tokens=False)
        word_encoding = tokenizer.encode(
            _SPACING_PROBE.split(), is_pretokenized=True, add_special_tokens=False
        )
        if by_words and text_encoding.ids != word_encoding.ids:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4", by_words)


class Encoder:
    """Document encoder with a bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.tokenizer = load_tokenizer(vocabulary.definition)
        self.known_words = pa.array([], pa.string())
        self.known_ids = self._lists([], [])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending the end id to each text. Nulls are treated as empty."""
        if self.vocabulary.by_words:
            words = split_words(texts)
            id_lists = self._ids_of(words.vocabulary.cast(pa.string())).take(words.ids)
            lengths = sum_segments(id_lists.value_lengths().to_numpy(), words.per_text)
        else:
            encoded = [
                self.tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            lengths = np.array([len(ids) for ids in encoded], np.int64)
            id_lists = self._lists([token for ids in encoded for token in ids], lengths)
        ids = np.insert(
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(lengths)[1:],
            self.vocabulary.end_id,
        )
        return ids, lengths_to_offsets(lengths + 1)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = pc.index_in(self.known_words, value_set=words)
        indices = np.full(len(words), -1)
        indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self.known_words) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORDS_PER_BATCH].to_pylist()
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays([self.known_ids, *map(self._encode_words, batches)])
        if len(ids) <= REMEMBERED_WORDS:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return self._lists(
            encoded.ids,
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)),
        )

    def _lists(self, ids: list[int], lengths: np.ndarray | list[int]) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(ids, self.vocabulary.id_type)
        )


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a getter for the current Python worker's encoder, whose word cache is reused across tasks.

    The encoder is stored in a broadcast value, which a worker retains for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                Vocabulary(**broadcast_state.value["vocabulary"])
            )
        return broadcast_state.value["encoder"]

    return get_encoder
