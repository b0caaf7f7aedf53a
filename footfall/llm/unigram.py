"""SentencePiece unigram encoding and decoding.

Text is segmented into the pieces that maximise the total log score. A double-array trie finds the
candidate pieces at each character, and the Viterbi algorithm selects the best path, vectorised
over the distinct words in a batch. Neither encoding nor decoding requires a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.functions.columns import ColumnOrName
from footfall.llm.trie import DoubleArrayTrie
from footfall.llm.word_cache import WordCache, flat_bytes, slice_by_bytes

SPACE_MARKER = "\u2581"
# Out-of-vocabulary penalty relative to the rarest piece, and the placeholder for invalid ids.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " \u2047 ".encode()
_TEXT_BYTES_AT_ONCE = 3 << 20
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log scores indexed by piece id, with a trie for piece lookup."""

    surfaces: pa.BinaryArray
    scores: np.ndarray
    trie: DoubleArrayTrie
    byte_ids: np.ndarray
    unknown_id: int

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a SentencePiece model, which must have byte fallback and split on spaces.

        Unigram scores are used unchanged. BPE models store merge ranks instead, which are
        converted to log probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        surfaces, pieces, byte_ids = [], {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_TEXT)
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                pieces[surfaces[-1]] = piece_id
        if len(byte_ids) < 256 or any(re.search(rb"[^ ] ", piece) for piece in pieces):
            raise ValueError(
                f"{model_path} lacks byte fallback or has pieces that span words"
            )

        ids = list(pieces.values())
        scores = np.zeros(len(model))
        scores[ids] = _log_scores(np.array(model.get_score(ids)))
        byte_to_id = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        return cls(
            pa.array(surfaces),
            scores,
            DoubleArrayTrie(pieces),
            byte_to_id,
            model.unk_id(),
        )


def _log_scores(raw_scores: np.ndarray) -> np.ndarray:
    if (raw_scores != raw_scores.round()).any():
        return raw_scores
    ranks = np.argsort(np.argsort(-raw_scores, kind="stable")) + 1
    return -np.log(ranks * np.sum(1 / ranks))


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text as piece ids, returning null for null and an empty array for empty text.

    A space is prepended, and spaces match the space marker in pieces. No other normalisation is
    applied. Out-of-vocabulary characters and literal space markers use byte fallback, which makes
    `decode` an exact inverse.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _make_word_cache(vocabulary)
        for texts in batches:
            yield from _encode_texts(texts, cache)

    return F.arrow_udf(encode_batches, "array<int>")(text)


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, returning null for a null array.

    Space markers become spaces, and one leading space is removed. Control ids are skipped, and
    null or out-of-range ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(id_lists, vocabulary)

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `ids` and whether they decode back to `text` (`round_trips`).

    Equivalent to `encode` followed by `decode`, but uses one Python worker instead of two and
    holds the ids for only a few megabytes of text in memory at a time.
    """

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = _make_word_cache(vocabulary)
        for batch in batches:
            for ids in _encode_texts(batch["text"], cache):
                rows, batch = batch[: len(ids)], batch[len(ids) :]
                is_match = pc.equal(
                    _decode_lists(ids, vocabulary), rows["text"]
                ).fill_null(True)
                yield pa.record_batch(
                    [rows[0], ids, is_match], ["doc_id", "ids", "round_trips"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, round_trips boolean"
    )


def _make_word_cache(vocabulary: Vocabulary) -> WordCache:
    return WordCache(lambda words: _best_paths(words, vocabulary))


def _encode_texts(texts: pa.StringArray, cache: WordCache) -> Iterator[pa.ListArray]:
    for chunk in slice_by_bytes(texts, _TEXT_BYTES_AT_ONCE):
        raw = chunk.cast(pa.binary()).fill_null(b"")
        prefixed = pc.if_else(
            pc.equal(raw, b""), raw, pc.binary_join_element_wise(b"", raw, b" ")
        )
        ids = pa.concat_arrays(list(cache.encode(prefixed)))
        yield pa.ListArray.from_arrays(ids.offsets, ids.values, mask=chunk.is_null())


def _decode_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    texts = []
    for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
        joined = _join_surfaces(
            id_lists[start : start + _DECODE_BATCH_ROWS], vocabulary
        )
        texts += [
            text and text.removeprefix(b" ").decode(errors="replace") for text in joined
        ]
    return pa.array(texts, pa.string())


def _join_surfaces(
    id_lists: pa.ListArray, vocabulary: Vocabulary
) -> list[bytes | None]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (ids < len(vocabulary.surfaces))
    surfaces = vocabulary.surfaces.take(np.where(is_valid, ids, vocabulary.unknown_id))
    offsets = np.cumulative_sum(
        id_lists.value_lengths().fill_null(0).to_numpy(), include_initial=True
    )
    surface_lists = pa.LargeListArray.from_arrays(
        offsets, surfaces, mask=id_lists.is_null()
    )
    return pc.binary_join(surface_lists, b"").to_pylist()


def _best_paths(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Run Viterbi segmentation on all words at once, advancing one byte offset at a time."""
    data, bounds = flat_bytes(words)
    sizes = np.diff(bounds)
    word_starts = np.repeat(bounds[:-1], sizes)
    word_ends = np.repeat(bounds[1:], sizes)
    starts, ends, ids, scores = _build_lattice(data, word_ends, vocabulary)

    offsets = starts - word_starts[starts]
    order = np.argsort(offsets.astype(np.min_scalar_type(sizes.max())), kind="stable")
    best_scores = np.full(len(data) + 1, -np.inf)
    backpointers = np.zeros(len(data) + 1, np.int64)
    for lo, hi in pairwise(
        [0, *np.flatnonzero(np.diff(offsets[order])) + 1, len(order)]
    ):
        # Edges that start at the same offset within their words all have distinct end positions.
        edges = order[lo:hi]
        path_scores = scores[edges] + (best_scores[starts[edges]] if lo else 0)
        is_better = path_scores > best_scores[ends[edges]]
        edges = edges[is_better]
        best_scores[ends[edges]], backpointers[ends[edges]] = (
            path_scores[is_better],
            edges,
        )

    is_piece_end = np.zeros(len(data) + 1, bool)
    positions = bounds[1:]
    while positions.size:
        is_piece_end[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[positions > word_starts[positions]]
    return pa.ListArray.from_arrays(
        np.cumsum(is_piece_end)[bounds], ids[backpointers[is_piece_end]]
    )


def _build_lattice(
    data: np.ndarray, word_ends: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the start, end, id and score arrays for all piece and byte-fallback edges."""
    is_char_start = data & 0xC0 != 0x80
    char_starts = np.flatnonzero(is_char_start)
    matches = [
        (char_starts[:0],) * 3,
        *vocabulary.trie.matches(data, char_starts, word_ends),
    ]
    starts, ends, ids = map(np.concatenate, zip(*matches))

    char_idx = np.cumsum(np.append(is_char_start, True))
    has_piece = np.zeros(char_idx[-1] + 1, bool)
    is_single_char = (char_idx[ends - 1] == char_idx[starts]) & (
        char_idx[ends] > char_idx[starts]
    )
    has_piece[char_idx[starts[is_single_char]]] = True
    fallback_positions = np.flatnonzero(~has_piece[char_idx[:-1]])
    penalties = is_char_start[fallback_positions] * (
        vocabulary.scores.min() - _UNKNOWN_PENALTY
    )
    return (
        np.concatenate([starts, fallback_positions]),
        np.concatenate([ends, fallback_positions + 1]),
        np.concatenate(
            [ids, vocabulary.byte_ids[data[fallback_positions]]], dtype=np.int32
        ),
        np.concatenate([vocabulary.scores[ids], penalties]),
    )
