import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from footfall.llm.queries import PIECE_MODEL, tokenizer_file
from footfall.llm.trie import DoubleArrayTrie
from footfall.llm.unigram import SPACE_MARKER, Vocabulary, decode, encode
from footfall.session import create_literal_df
from tests.llm.made_up import documents, generate_text, with_clashing_columns

EDGE_CASE_TEXTS = [
    "Hello, world!",
    "  two  spaces and a\ttab\r\n",
    "naïve café, 東京 and \U0001d11e \U000e0041",
    "<s> </s> <unk> <0x41> \x00",
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def encode_texts(spark, texts, vocabulary):
    docs_df = with_clashing_columns(documents(spark, texts))
    encoded_df = docs_df.select("doc_id", encode("text", vocabulary))
    return [ids for _, ids in sorted(encoded_df.collect())]


def write_unigram_model(processor, scores, path: Path) -> str:
    """Write the processor's pieces as a unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece_id: int) -> bytes:
        type_checks = {
            2: processor.is_unknown,
            3: processor.is_control,
            6: processor.is_byte,
        }
        piece_type = next(
            (code for code, check in type_checks.items() if check(piece_id)), 1
        )
        text_field = encode_field(1, processor.id_to_piece(piece_id).encode())
        return encode_field(
            1,
            text_field + struct.pack("<BfBB", 0x15, scores[piece_id], 0x18, piece_type),
        )

    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    keep_spaces_spec = encode_field(3, b"\x20\x00")
    pieces = b"".join(map(encode_piece, range(len(processor))))
    path.write_bytes(pieces + byte_fallback_spec + keep_spaces_spec)
    return str(path)


def test_trie_matches_brute_force_search():
    rng = random.Random(0)
    keys = {
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 5))): n for n in range(150)
    }
    text = bytes(rng.choices(b"\x00abc\xff", k=300))
    offsets = np.arange(len(text))
    limits = offsets // 50 * 50 + 50
    match_batches = DoubleArrayTrie(keys).matches(
        np.frombuffer(text, np.uint8), offsets, limits
    )
    assert {match for batch in match_batches for match in zip(*batch)} == {
        (start, end, keys[text[start:end]])
        for start in range(len(text))
        for end in range(start + 1, start // 50 * 50 + 51)
        if text[start:end] in keys
    }


def test_encode_selects_highest_scoring_segmentation(spark, vocabulary, library):
    scores = {
        library.id_to_piece(n): score
        for n, score in enumerate(vocabulary.scores)
        if score < 0
    }

    @cache
    def get_best_score(text):
        prefixes = (text[:n] for n in range(1, len(text) + 1) if text[:n] in scores)
        return max(
            (scores[p] + get_best_score(text[len(p) :]) for p in prefixes), default=0
        )

    texts = [generate_text(n, 6) for n in range(60)] + ["internationalisation    again"]
    for text, ids in zip(texts, encode_texts(spark, texts, vocabulary)):
        normalized = f" {text}".replace(" ", SPACE_MARKER)
        assert vocabulary.scores[ids].sum() == pytest.approx(get_best_score(normalized))


def test_unigram_encoding_matches_sentencepiece(spark, vocabulary, library, tmp_path):
    path = write_unigram_model(library, vocabulary.scores, tmp_path / "unigram.model")
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 12) for n in range(100))]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert encode_texts(spark, texts, Vocabulary.load(path)) == expected


def test_encode_decode_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        None,
        "",
        f"a{SPACE_MARKER}b",
        "x" * 70_000,
        generate_text(0, 50_000),
    ]
    round_trip_col = decode(encode("text", vocabulary), vocabulary)
    round_trip_df = documents(spark, texts).select("doc_id", round_trip_col)
    assert [text for _, text in sorted(round_trip_df.collect())] == texts


def test_out_of_vocabulary_characters_use_byte_fallback(spark, vocabulary, library):
    clef_ids, empty_ids, null_ids = encode_texts(
        spark, ["\U0001d11e", "", None], vocabulary
    )
    assert library.id_to_piece(clef_ids) == [
        SPACE_MARKER,
        "<0xF0>",
        "<0x9D>",
        "<0x84>",
        "<0x9E>",
    ]
    assert (empty_ids, null_ids) == ([], None)
    assert encode_texts(spark, [], vocabulary) == []


def test_decode_handles_external_and_invalid_token_ids(spark, vocabulary, library):
    id_lists = [
        [1, *library.encode("Hello  café \U0001d11e"), 2],
        [None, 99_999, -1],
        [3 + 0xFF],
        [],
    ]
    decoded_df = create_literal_df(spark, zip(id_lists), "ids array<int>").select(
        decode("ids", vocabulary)
    )
    expected = ["Hello  café \U0001d11e", "⁇  ⁇  ⁇ ", "�", ""]
    assert [text for (text,) in decoded_df.collect()] == expected
