"""Word tokenization and text batching within a task. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and stored as indices into a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        sum_segments(non_empty, tokens.value_lengths().to_numpy()),
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. Segments may be empty."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, unsorted, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with the raw bytes of each segment of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = 4 << 20) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` of text each, to bound a task's memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.unique(byte_offsets // target_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])
