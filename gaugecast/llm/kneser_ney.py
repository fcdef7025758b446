"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), estimated with Spark.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to one space. An n-gram
hash packs 16 bits per symbol, oldest in the lowest bits, so a shift drops the oldest symbol and a mask extracts the
context.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.words import lengths_to_offsets, factorize, sum_segments
from gaugecast.relational import aggregate, derive_columns, project
from gaugecast.sources.scratch import Materializer

ORDER = 4
SYMBOL_BITS = 16
CHARS_PER_BATCH = 1 << 20

_SPACE = ord(" ")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class SortedHashIndex:
    """Lookup table of numeric rows, using binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up ``hashes`` and return one array per value column, using ``default`` for missing keys."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices].T, default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram counts, plus the total count and backoff mass of each context."""

    grams: SortedHashIndex
    contexts: SortedHashIndex

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each highest-order n-gram."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            suffixes = ngrams >> np.uint64(SYMBOL_BITS * (ORDER - order))
            (discounted,) = self.grams.get(suffixes, 0)
            total, backoff_mass = self.contexts.get(
                suffixes & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1), 1
            )
            probability = (discounted + backoff_mass * probability) / total
        return -np.log2(probability)


def estimate_models(
    counts: DataFrame, max_ngrams_per_order: int, store: Materializer
) -> dict[int, CharacterModel]:
    """Estimate models from the highest-order n-gram counts ``(model, gram, n)``.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram. Each order has its own
    discount and is pruned to at most ``max_ngrams_per_order`` of its most frequent n-grams. The full count of each
    pruned n-gram is added to the backoff mass.
    """
    suffixes = project(
        counts, "model", gram=f"explode({_suffixes_expr(range(2, ORDER + 1))})"
    ).distinct()
    continuation_counts = aggregate(
        suffixes,
        ["model", f"shiftrightunsigned(gram, {SYMBOL_BITS}) AS gram"],
        n="count(*)",
    )
    order_expr = f"size(array_remove({_suffixes_expr(range(1, ORDER + 1))}, 0L))"
    ngrams = store(
        derive_columns(counts.unionByName(continuation_counts), gram_order=order_expr)
    )

    bands = aggregate(
        ngrams,
        ["model", "gram_order", "floor(8 * log2(n)) AS band"],
        grams="count(*)",
        least="min(n)",
    )
    bands = derive_columns(
        bands,
        so_far="sum(grams) OVER (PARTITION BY model, gram_order ORDER BY band DESC)",
    )
    n1_expr, n2_expr = (f"(1 + sum(IF(least = {n}, grams, 0)))" for n in (1, 2))
    order_params = aggregate(
        bands,
        ["model", "gram_order"],
        discount=f"{n1_expr} / ({n1_expr} + 2 * {n2_expr})",
        least_kept=f"min(least) FILTER (WHERE so_far <= {max_ngrams_per_order})",
    )
    ngrams = derive_columns(
        ngrams.join(F.broadcast(order_params), ["model", "gram_order"]),
        discounted="IF(n >= least_kept, n - discount, 0)",
        context=f"gram & (shiftleft(1L, {SYMBOL_BITS} * (gram_order - 1)) - 1)",
    )
    contexts = aggregate(
        ngrams, ["model", "context"], total="double(sum(n))", spent="sum(discounted)"
    )
    ngram_indexes = _build_hash_indexes(
        ngrams.filter("discounted > 0").select("model", "gram", "discounted")
    )
    context_indexes = _build_hash_indexes(
        project(
            contexts.filter("spent > 0"), "model", "context", "total", "total - spent"
        )
    )
    return {
        model_id: CharacterModel(ngram_indexes[model_id], context_indexes[model_id])
        for model_id in ngram_indexes
    }


def count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial n-gram counts for each batch, as signed hashes and their frequencies."""
    for _, ngrams, _ in _iter_ngram_batches(texts):
        distinct, counts = np.unique(ngrams, return_counts=True)
        yield distinct.view(np.int64), counts


def compute_code_lengths(
    texts: pa.Array, models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total code length in bits under each model, and its symbol count."""
    bits = np.zeros((len(texts), len(models)))
    n_symbols = np.zeros(len(texts), np.int64)
    for text_indices, ngrams, lengths in _iter_ngram_batches(texts):
        distinct, inverse = factorize(ngrams)
        np.add.at(n_symbols, text_indices, lengths)
        for column, model in zip(bits.T, models):
            np.add.at(
                column,
                text_indices,
                sum_segments(model.bits(distinct)[inverse], lengths),
            )
    return bits, n_symbols


def _suffixes_expr(orders: range) -> str:
    return f"array({', '.join(f'shiftrightunsigned(gram, {SYMBOL_BITS * (ORDER - order)})' for order in orders)})"


def _build_hash_indexes(entries: DataFrame) -> dict[int, SortedHashIndex]:
    model_ids, hashes, *values = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    hashes, values = hashes.view(np.uint64), np.column_stack(values)
    sort_order = np.lexsort((hashes, model_ids))
    unique_ids, starts = np.unique(model_ids[sort_order], return_index=True)
    rows_by_model = zip(unique_ids.tolist(), np.split(sort_order, starts[1:]))
    return {
        model_id: SortedHashIndex(hashes[rows], values[rows])
        for model_id, rows in rows_by_model
    }


def _iter_ngram_batches(
    texts: pa.Array,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield bounded batches of (text index per chunk, n-gram hashes, n-gram count per chunk), chunking long texts."""
    text_indices, chunks, buffered_chars = [], [], 0
    for text_idx, value in enumerate(texts):
        text = value.as_py() or ""
        for start in range(0, len(text), CHARS_PER_BATCH):
            text_indices.append(text_idx)
            chunks.append(
                f"{' ' * (ORDER - 1)}{text[start : start + CHARS_PER_BATCH]} "
            )
            buffered_chars += len(chunks[-1])
            if buffered_chars >= CHARS_PER_BATCH:
                yield text_indices, *_hash_ngrams(chunks)
                text_indices, chunks, buffered_chars = [], [], 0
    if chunks:
        yield text_indices, *_hash_ngrams(chunks)


def _hash_ngrams(padded_chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        "".join(padded_chunks).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.zeros(unique_code_points[-1] + 1, "<u2")
    alphabet[unique_code_points] = [
        _encode_character(chr(code_point)) for code_point in unique_code_points
    ]
    symbols = alphabet[code_points]

    lengths = np.array([len(chunk) for chunk in padded_chunks])
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[lengths_to_offsets(lengths)[:-1, None] + np.arange(ORDER - 1)] = True
    symbols = symbols[keep_mask]
    lengths = sum_segments(keep_mask, lengths)

    windows = np.ndarray(
        len(symbols) - ORDER + 1, "<u8", symbols, strides=symbols.strides
    )
    cross_chunk_indices = lengths_to_offsets(lengths)[1:-1, None] - np.arange(1, ORDER)
    return np.delete(windows, cross_chunk_indices.ravel()), lengths - (ORDER - 1)


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    # Code points above 16 bits are hashed into the surrogate range, which holds no characters. They may collide.
    return (
        code_point
        if code_point >> SYMBOL_BITS == 0
        else _SURROGATES[code_point % len(_SURROGATES)]
    )
