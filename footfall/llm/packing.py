"""Packing tokenized documents into as few training sequences as possible.

`tokenize_and_chunk` splits documents into token chunks, `pack_chunks` assigns the chunks to
sequences, and `assemble_sequences` concatenates their token ids. Bin packing uses only lengths.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.bins import best_fit_decreasing, refine_bins
from footfall.llm.columns import temp_column_name, utf8
from footfall.llm.word_cache import (
    ID_LIST_TYPE,
    WordCache,
    flat_bytes,
    slice_by_bytes,
    word_breaks,
)
from footfall.scratch import materialize

_ID_BYTES = 4
# Tokenizer input sizes: in words for cache misses, or in bytes when encoding whole texts.
_WORDS_PER_CALL = 64
_UNCACHED_BYTES = 256 << 10


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only documents longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Every chunk after a document's first is full. Null
    text is treated as empty and yields only `end_id`. Rows with null or duplicate ids are kept.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            offset = 0
            for ids in encode(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][offset : offset + len(ids)], ids, capacity, end_id
                )
                offset += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), utf8(F.make_valid_utf8("text")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, chunks_per_pool: int = 25_000
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, based only on `length`.

    Lengths are hash-partitioned into pools of about `chunks_per_pool` rows, so pools have similar
    length distributions, and each pool is packed by one task. Assignments are then joined back to
    the other columns. Duplicate rows are separate chunks. A null length is treated as 0, and a
    length above `capacity` raises an error.
    """
    row_id_col = temp_column_name()
    unassigned = chunks.drop("sequence_id", "offset")
    # Materialize the row ids so that a retried task receives the same rows.
    indexed = materialize(
        unassigned.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    n_pools = max(1, ceil(indexed.count() / chunks_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(row_id_col)
        bins, offsets = _place(pool["length"].fill_null(0).to_pylist(), capacity)
        sequence_ids = bins * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {
                row_id_col: pool[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        indexed.select(
            row_id_col,
            "length",
            F.pmod(F.xxhash64(row_id_col), F.lit(n_pools)).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{row_id_col} long, sequence_id long, offset long")
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: token `ids`, token count, and each chunk's doc id and offset."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _make_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Build an encoder, with a word cache if a byte-level tokenizer encodes words independently."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Iterable[bytes]) -> pa.ListArray:
        decoded = [text.decode() for text in texts]
        encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte length, as per-word calls are slow."""
        data, word_offsets = flat_bytes(words)
        is_split_point = ~word_breaks(data)[word_offsets]
        is_split_point[::_WORDS_PER_CALL] = True
        ids = encode(
            data[start:end].tobytes()
            for start, end in pairwise(word_offsets[is_split_point])
        ).values
        token_starts = np.cumulative_sum(
            token_bytes[ids.to_numpy()], include_initial=True
        )
        return pa.ListArray.from_arrays(token_starts.searchsorted(word_offsets), ids)

    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch("[!-~]+", t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    ):
        # A byte-level token string has one character per byte.
        vocab_tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = np.fromiter(map(len, vocab_tokens), int)
        return WordCache(encode_words).encode
    return lambda texts: (
        encode(batch.to_pylist()) for batch in slice_by_bytes(texts, _UNCACHED_BYTES)
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(doc_lengths), end_id).astype(
        "<u4"
    )
    chunk_counts = doc_lengths // capacity + 1
    doc_index = np.repeat(np.arange(len(ids)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_index]
    )
    ends = doc_lengths[doc_index] % capacity + 1 + chunk_index * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = np.cumulative_sum(
        lengths * _ID_BYTES, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def _place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the chunks and return each one's bin index and offset within that bin."""
    if not 0 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"the length of a piece must lie between 0 and {capacity}")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_index, chunks in enumerate(
        refine_bins(best_fit_decreasing(lengths, capacity), lengths, capacity)
    ):
        offset = 0
        for chunk in chunks:
            bins[chunk], offsets[chunk] = bin_index, offset
            offset += lengths[chunk]
    return bins, offsets
