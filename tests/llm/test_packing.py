import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from footfall.llm import word_cache
from footfall.llm.bins import best_fit_decreasing, refine_bins
from footfall.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from footfall.llm.queries import BYTE_TOKENIZER, tokenizer_file
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def fills(bins, lengths):
    assert sorted(chunk for chunks in bins for chunk in chunks) == list(
        range(len(lengths))
    )
    return sorted(sum(lengths[chunk] for chunk in chunks) for chunks in bins)


@pytest.mark.parametrize(
    "start, expected",
    [
        ([[60], [30], [10]], [100]),
        ([[50, 40], [50, 40], [20]], [100, 100]),
        ([[70, 12, 13], [30, 46], [29]], [100, 100]),
    ],
    ids=["moves", "one for one", "two for one"],
)
def test_moves_and_swaps_reduce_bin_count(start, expected):
    lengths = [length for chunks in start for length in chunks]
    indices = iter(range(len(lengths)))
    bins = [[next(indices) for _ in chunks] for chunks in start]
    assert fills(refine_bins(bins, lengths, 100), lengths) == expected


def test_local_search_improves_on_best_fit_decreasing():
    lengths = random.Random(0).choices(range(300, 1100), k=3000)
    bins = best_fit_decreasing(lengths, 2048)
    before = fills(bins, lengths)
    after = fills(refine_bins(bins, lengths, 2048), lengths)
    assert max(before + after) <= 2048 and len(after) < 0.99 * len(before)
    assert np.square(after).sum() > np.square(before).sum()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_tokenizer_output(spark, name):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "é",
        "東",
        "12",
    ]
    parts += ["word", "A", ".", "<|endoftext|>", "\U0001f33b", "\x00"]
    texts = [None, "", generate_text(0, 30_000), "x" * 3000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    path = tokenizer_file(name)
    ids_by_doc = defaultdict(list)
    chunks = tokenize_and_chunk(
        with_clashing_columns(documents(spark, texts)), path, capacity=8
    )
    for doc_id, chunk_index, start, length, ids in collect_sorted_rows(chunks):
        assert start == len(ids_by_doc[doc_id]) and 4 * length == len(ids)
        assert length == 8 or chunk_index == 0 < length < 8
        ids_by_doc[doc_id] += unpack_token_ids(ids)
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    assert list(ids_by_doc.values()) == [[*encoding.ids, 0] for encoding in encodings]


def test_token_ids_are_unchanged_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 500)
    monkeypatch.setattr(word_cache, "_TEXT_BYTES_AT_ONCE", 200)
    texts = [generate_text(n, n % 40).encode() for n in range(100)]
    cache = word_cache.WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), word_cache.ID_LIST_TYPE)
    )
    encoded = pa.concat_arrays(list(cache.encode(pa.array(texts))))
    assert list(map(bytes, encoded.to_pylist())) == texts


@pytest.mark.parametrize("pool_pieces", [100, 25_000])
def test_packs_each_chunk_exactly_once_without_gaps(spark, pool_pieces):
    rng = random.Random(2)
    rows = [(n, min(200, int(rng.lognormvariate(3.5, 1)) + 1)) for n in range(600)]
    rows += [(7, 30)] * 300
    packed_df = pack_chunks(
        create_literal_df(spark, rows, "row long, length long"), 200, pool_pieces
    )
    assert collect_sorted_rows(packed_df, "row", "length") == sorted(rows)
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) <= 200 - length
        sequences[sequence_id].append(length)
    n_pools = -(-len(rows) // pool_pieces)
    assert len(sequences) <= 1.02 * sum(length for _, length in rows) / 200 + n_pools


def test_sequences_concatenate_chunk_token_ids(spark):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        *((n, generate_text(n, n)) for n in range(2, 60)),
    ]
    chunks = tokenize_and_chunk(
        create_documents_df(spark, rows), tokenizer_file(BYTE_TOKENIZER), 64
    )
    packed_df = pack_chunks(chunks, 64)
    expected = defaultdict(list)
    for sequence_id, _, doc_id, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "doc_id", "ids"
    ):
        expected[sequence_id].append((doc_id, unpack_token_ids(ids)))
    assert sum(ids[-1] == 0 for parts in expected.values() for _, ids in parts) == len(
        rows
    )
    for sequence_id, n_tokens, ids, doc_ids, offsets in assemble_sequences(
        packed_df
    ).collect():
        expected_doc_ids, parts = zip(*expected.pop(sequence_id))
        assert (doc_ids, unpack_token_ids(ids)) == (
            list(expected_doc_ids),
            sum(parts, []),
        )
        assert [*offsets, n_tokens] == list(accumulate(map(len, parts), initial=0))
    assert not expected


def test_handles_edge_case_lengths_and_empty_input(spark):
    def pack_lengths(*lengths):
        chunks = with_clashing_columns(
            create_literal_df(spark, zip(lengths), "length int")
        )
        return collect_sorted_rows(
            pack_chunks(chunks, 10), "length", "sequence_id", "offset"
        )

    assert pack_lengths() == []
    assert pack_lengths(10, None, 0) == [(None, 0, 10), (0, 0, 10), (10, 0, 0)]
    with pytest.raises(PythonException, match="between 0 and 10"):
        pack_lengths(11)
