"""On-disk token id storage, with each document compressed independently using a shared Zstandard dictionary.

A store is a directory containing:

- ``dictionary.zstd``, trained on the id arrays of short documents, which compress poorly without a dictionary;
- ``*.tokens`` files, range-partitioned by ``doc_id``: one frame of little-endian ids per document, then an index of
  frame offsets, then a footer with the dictionary's SHA-256, the bytes per id and the document count;
- ``manifest``, a Parquet table listing the files in order. Each task attempt writes to a unique file name, and only
  files in the manifest belong to the store, so executor loss or a task retry cannot corrupt it.

The directory can be on any file system that Arrow supports.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.encoding import Encoder, Vocabulary
from gaugecast.llm.words import segments_to_binary, lengths_to_offsets, slice_by_bytes
from gaugecast.relational import derive_columns, project, repartition_for_compute
from gaugecast.sources.files import exists, qualify_path

MAGIC = b"ZTOKENS1"
SHORT_DOCUMENT_BYTES = 8 << 10

_FOOTER_FORMAT = "<8s32sQQ"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_IDS_PER_BATCH = 2 << 20


class CorruptStoreError(ValueError):
    """Raised when a file is not a token file or was written with a different dictionary."""


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    file_bytes: int = 256 << 20,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 2_000,
) -> None:
    """Encode each full ``text`` into a new store in ascending ``doc_id`` order, about ``file_bytes`` of text per file.

    The dictionary is trained on at most ``sample_documents`` short documents. Null or empty text is encoded as just the
    end token. Null ids sort first, and rows with duplicate ids are all written, adjacent and in deterministic order.
    Empty input produces an empty store. Raises ``FileExistsError`` if ``folder`` already contains a completed store.
    """
    spark = docs.sparkSession
    uri = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a token store")
    texts = project(
        docs, doc_id="bigint(doc_id)", text="text", content="xxhash64(text)"
    )
    is_short = F.octet_length("text") <= SHORT_DOCUMENT_BYTES
    n_short, n_bytes = texts.agg(
        F.count_if(is_short), F.sum(F.octet_length("text"))
    ).first()

    sample_key = F.pmod(F.xxhash64("doc_id", "content"), F.lit(max(n_short, 1)))
    sample = (
        texts.filter(is_short & (sample_key < sample_documents))
        .orderBy(sample_key, "content")
        .limit(sample_documents)
    )
    dictionary = _train_dictionary(
        sample.toArrow()["text"].combine_chunks(), vocabulary, dictionary_bytes
    )
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    with file_system.open_output_stream(
        f"{root}/dictionary.zstd", compression=None
    ) as sink:
        sink.write(dictionary)

    n_files = max(
        ceil((n_bytes or 0) / file_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(
        n_files, "doc_id", "content"
    ).sortWithinPartitions("doc_id", "content")
    files = sorted_texts.mapInArrow(
        lambda batches: _write_file(batches, uri, vocabulary, dictionary),
        "file string, first_id long, last_id long, n_documents long, n_tokens long, n_bytes long",
    )
    manifest = derive_columns(
        files, start="sum(n_tokens) OVER (ORDER BY file) - n_tokens"
    )
    manifest.write.mode("append").parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian 32-bit integers)."""
    uri = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(uri, manifest_row["file"]) as file:
                starts = (
                    manifest_row["start"]
                    + lengths_to_offsets(file.index["n_tokens"])[:-1]
                )
                split_indices = np.flatnonzero(np.diff(starts // _IDS_PER_BATCH)) + 1
                for entries, batch_starts in zip(
                    np.split(file.index, split_indices), np.split(starts, split_indices)
                ):
                    ids = np.concatenate(file.read(entries), dtype="<u4")
                    doc_ids = pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    )
                    packed_ids = segments_to_binary(
                        ids, lengths_to_offsets(entries["n_tokens"])
                    )
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": batch_starts, "ids": packed_ids}
                    )

    files = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return repartition_for_compute(files, ["file"]).mapInArrow(
        read_files, "doc_id long, start long, ids binary"
    )


def read_document(folder: str, doc_id: int) -> np.ndarray:
    """Return the token ids of the first document with ``doc_id``. Reads one index and one frame, without Spark."""
    file_system, root = FileSystem.from_uri(folder)
    range_filters = [("first_id", "<=", doc_id), ("last_id", ">=", doc_id)]
    for name in sorted(
        pq.read_table(
            f"{root}/manifest", filesystem=file_system, filters=range_filters
        )["file"].to_pylist()
    ):
        with TokenFile(folder, name) as file:
            entries = file.index[
                file.index["has_id"] & (file.index["doc_id"] == doc_id)
            ]
            if len(entries):
                return file.read(entries[:1])[0]
    raise KeyError(doc_id)


class TokenFile:
    """Reader for a single token file. ``index`` has one entry per document."""

    def __init__(self, folder: str, name: str) -> None:
        file_system, root = FileSystem.from_uri(folder)
        with file_system.open_input_file(f"{root}/dictionary.zstd") as source:
            dictionary = source.read()
        self._source = file_system.open_input_file(f"{root}/{name}")
        footer_offset = self._source.size() - _FOOTER_BYTES
        magic, digest, id_bytes, n_documents = struct.unpack(
            _FOOTER_FORMAT, self._source.read_at(_FOOTER_BYTES, footer_offset)
        )
        if (magic, digest) != (MAGIC, hashlib.sha256(dictionary).digest()):
            self._source.close()
            raise CorruptStoreError(
                f"{name} was not written with the dictionary of {folder}"
            )
        index_bytes = n_documents * _INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            self._source.read_at(index_bytes, footer_offset - index_bytes),
            _INDEX_ENTRY_DTYPE,
        )
        self._id_type = f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def read(self, entries: np.ndarray) -> list[np.ndarray]:
        """Fetch the token ids for consecutive index entries in a single read."""
        offsets = lengths_to_offsets(entries["n_bytes"]).tolist()
        content = memoryview(self._source.read_at(offsets[-1], entries["offset"][0]))
        frames = (content[start:stop] for start, stop in zip(offsets, offsets[1:]))
        return [
            np.frombuffer(self._decompressor.decompress(frame), self._id_type)
            for frame in frames
        ]


def _train_dictionary(texts: pa.Array, vocabulary: Vocabulary, size: int) -> bytes:
    samples = segments_to_binary(*Encoder(vocabulary).encode(texts)).to_pylist()
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, for which Zstandard accepts any bytes.
        return b"".join([MAGIC, *samples])[:size]


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    if (first_batch := next(sub_batches, None)) is None:
        return
    encoder = Encoder(vocabulary)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_system, root = FileSystem.from_uri(folder)
    name = f"{TaskContext.get().partitionId():09}-{uuid.uuid4().hex}.tokens"
    index_parts = []
    with file_system.open_output_stream(f"{root}/{name}", compression=None) as sink:
        for sub_batch in chain([first_batch], sub_batches):
            ids, offsets = encoder.encode(sub_batch["text"])
            frames = [
                compressor.compress(document)
                for document in segments_to_binary(ids, offsets).to_pylist()
            ]
            entries = np.zeros(len(frames), _INDEX_ENTRY_DTYPE)
            entries["doc_id"], entries["has_id"] = (
                sub_batch["doc_id"].fill_null(0),
                sub_batch["doc_id"].is_valid(),
            )
            entries["n_bytes"], entries["n_tokens"] = [
                len(frame) for frame in frames
            ], np.diff(offsets)
            index_parts.append(entries)
            sink.write(b"".join(frames))
        index = np.concatenate(index_parts)
        index["offset"] = lengths_to_offsets(index["n_bytes"])[:-1]
        sink.write(index.tobytes())
        sink.write(
            struct.pack(
                _FOOTER_FORMAT,
                MAGIC,
                hashlib.sha256(dictionary).digest(),
                ids.itemsize,
                len(index),
            )
        )
        summary = {
            "file": name,
            "first_id": int(index["doc_id"].min()),
            "last_id": int(index["doc_id"].max()),
            "n_documents": len(index),
            "n_tokens": int(index["n_tokens"].sum()),
            "n_bytes": sink.tell(),
        }
    yield pa.RecordBatch.from_pylist([summary])
