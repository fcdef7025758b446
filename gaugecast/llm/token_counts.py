"""Exact token counts, with long documents encoded as overlapping chunks across executors.

Tokens near a chunk boundary are unreliable, but two encodings of the same span quickly converge. Adjacent chunks are
spliced after a *stable* token that appears in both at the same offset, away from either boundary:

- For SentencePiece BPE, every token is stable. A token sequence is the encoding of its text if and only if each
  adjacent pair is the encoding of its own text, and every pair in the spliced sequence comes from one of the two chunks.
- For a ``tokenizers`` file, the last token of a pre-token is stable. Both scans proceed identically from that boundary,
  and each pre-token is encoded independently.

If any overlap in a document has no such token, the document is retried with larger overlaps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugecast.llm.encoding import load_tokenizer
from gaugecast.llm.frames import chunk_text, bind_once
from gaugecast.relational import (
    aggregate,
    derive_columns,
    project,
    repartition_for_compute,
)
from gaugecast.sources.scratch import temp_tables, materialize

# Normalisation rules and special tokens span fewer characters than this.
EDGE_MARGIN = 32
OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks used) for each input row.

    The count matches the library's for the full ``text`` without added special tokens, for any chunk or overlap size.
    The tokenizer file is a SentencePiece BPE ``.model`` or a ``tokenizers`` ``.json``. Null text is treated as empty
    and has no tokens. ``doc_id`` is a pass-through column, so it may be null or duplicated.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    tokenizer_file = _TokenizerFile(
        Path(tokenizer_path).read_bytes(), Path(tokenizer_path).suffix == ".model"
    )

    @F.arrow_udf("long")
    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_file.open()
        for batch in batches:
            yield pa.array(
                [tokenizer.count(text.as_py()) for text in batch], pa.int64()
            )

    texts = derive_columns(
        project(docs, "doc_id", text="coalesce(text, '')"),
        n_bytes="bigint(octet_length(text))",
    )
    is_short = F.col("n_bytes") <= chunk_chars
    counts = texts.filter(is_short).select(
        "doc_id", "n_bytes", count_unchunked("text").alias("n_tokens")
    )
    counts = derive_columns(counts, n_chunks="1L")
    with temp_tables(docs) as write_temp:
        pending = write_temp(
            texts.filter(~is_short).withColumn(
                "document", F.monotonically_increasing_id()
            )
        )
        while not pending.isEmpty():
            merged = materialize(
                _merge_chunk_counts(
                    _tokenize_chunks(
                        pending, tokenizer_file, chunk_chars, overlap_chars
                    )
                )
            )
            counts = counts.unionByName(merged.filter("aligned").select(counts.columns))
            if (unaligned := merged.filter("NOT aligned")).isEmpty():
                break
            pending = write_temp(pending.join(unaligned, "document", "semi"))
            overlap_chars *= OVERLAP_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)
    return counts


class _SentencePieceTokenizer:
    def __init__(self, content: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=content)

    def count(self, text: str) -> int:
        return len(self.processor.encode(text))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, end offsets and a stability mask. Only the last byte token of a character is stable."""
        encoded = self.processor.encode(text, out_type="offset_mapping")
        offsets = np.array(encoded["offsets"], [("start", np.int64), ("end", np.int64)])
        return (
            np.array(encoded["ids"], np.int64),
            offsets["end"],
            offsets["start"] < offsets["end"],
        )


class _PreTokenizingTokenizer:
    def __init__(self, content: bytes) -> None:
        self.tokenizer = load_tokenizer(content.decode())

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, end offsets and a stability mask."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        ends = np.array([end for _, end in encoded.offsets], np.int64)
        return (
            np.array(encoded.ids, np.int64),
            ends,
            np.diff(encoded.word_ids, append=-1) != 0,
        )


@dataclass(frozen=True)
class _TokenizerFile:
    content: bytes
    is_sentencepiece: bool

    def open(self) -> _SentencePieceTokenizer | _PreTokenizingTokenizer:
        return (
            _SentencePieceTokenizer
            if self.is_sentencepiece
            else _PreTokenizingTokenizer
        )(self.content)


def _tokenize_chunks(
    texts: DataFrame,
    tokenizer_file: _TokenizerFile,
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Return each chunk's token count and the stable tokens in its head and tail overlaps.

    ``marks`` packs each token's id with its offset in the overlap. ``through`` is its 1-based position in the chunk.
    """

    def summarize_chunk(
        ids: np.ndarray, ends: np.ndarray, is_stable: np.ndarray
    ) -> dict:
        summary = {"n": len(ids)}
        for side, offsets in (("head", ends), ("tail", ends - chunk_chars)):
            indices = np.flatnonzero(
                is_stable
                & (offsets >= EDGE_MARGIN)
                & (offsets <= overlap_chars - EDGE_MARGIN)
            )
            summary[side] = {
                "marks": offsets[indices] << 32 | ids[indices],
                "through": indices + 1,
            }
        return summary

    overlap_ddl = "struct<marks array<long>, through array<long>>"

    @F.arrow_udf(f"n long, head {overlap_ddl}, tail {overlap_ddl}")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_file.open()
        overlap_type = pa.struct(
            {"marks": pa.list_(pa.int64()), "through": pa.list_(pa.int64())}
        )
        for batch in batches:
            summaries = [
                summarize_chunk(*tokenizer.tokens(text.as_py())) for text in batch
            ]
            yield pa.array(
                summaries,
                pa.struct(
                    {"n": pa.int64(), "head": overlap_type, "tail": overlap_type}
                ),
            )

    chunks = bind_once(
        chunk_text(F.col("text"), chunk_chars),
        lambda segments: F.transform(
            segments,
            lambda segment, i: F.concat_ws(
                "", segment, F.left(F.get(segments, i + 1), F.lit(overlap_chars))
            ),
        ),
    )
    # Drop a final chunk that fits within the overlap, since the previous chunk already covers it.
    chunks = F.filter(
        chunks, lambda chunk, i: (i == 0) | (F.length(chunk) > overlap_chars)
    )
    exploded = texts.select(
        "document", "doc_id", "n_bytes", F.posexplode(chunks).alias("chunk", "text")
    )
    return (
        repartition_for_compute(exploded, ["document", "chunk"])
        .withColumn("text", encode("text"))
        .select("*", "text.*")
        .drop("text")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, subtracting the tokens duplicated on either side of each splice point."""
    splices = derive_columns(
        chunks, next="lead(head) OVER (PARTITION BY document ORDER BY chunk)"
    )
    splices = derive_columns(
        splices, mark="get(array_intersect(tail.marks, next.marks), 0)"
    )
    tail_position, next_position = (
        f"{side}.through[array_position({side}.marks, mark) - 1]"
        for side in ("tail", "next")
    )
    return aggregate(
        derive_columns(
            splices, counted=f"IF(next IS NULL, n, {tail_position} - {next_position})"
        ),
        ["document", "doc_id", "n_bytes"],
        n_tokens="sum(counted)",
        n_chunks="count(*)",
        aligned="count(counted) = count(*)",
    )
