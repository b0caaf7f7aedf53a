import random

import numpy as np
import pytest

from footfall.llm import hamming_search
from footfall.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import with_clashing_columns

CODES_SCHEMA = "id long, code binary"


def brute_force_search(codes, queries, k):
    def hamming_distance(left, right):
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return sorted(
        (query_id, rank, code_id, distance)
        for query_id, query in queries
        for rank, (distance, code_id) in enumerate(
            sorted((hamming_distance(query, code), code_id) for code_id, code in codes)[
                :k
            ],
            start=1,
        )
    )


@pytest.mark.parametrize("n_bytes", [1, 3, 8, 32])
def test_matches_brute_force_across_shards_and_blocks(spark, n_bytes):
    rng = random.Random(n_bytes)
    common_code = rng.randbytes(n_bytes)
    codes = [
        (n - 50, common_code if n % 3 == 0 else rng.randbytes(n_bytes))
        for n in range(900)
    ]
    queries = [*codes[::40], (5000, bytes(n_bytes))]
    neighbors = nearest_codes(
        create_literal_df(spark, codes, CODES_SCHEMA),
        create_literal_df(spark, queries, CODES_SCHEMA),
        7,
        300,
        10,
    )
    assert collect_sorted_rows(neighbors) == brute_force_search(codes, queries, 7)


def test_search_terminates_early_once_result_is_exact(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 1 << 16, (5000, 4)).astype(np.uint16)
    codes[1] = codes[0] ^ np.array([1, 1, 1, 3], np.uint16)
    radii = []
    original_probe = hamming_search._SegmentTable.probe

    def probe_spy(table, keys, radius):
        radii.append(int(radius))
        return original_probe(table, keys, radius)

    monkeypatch.setattr(hamming_search._SegmentTable, "probe", probe_spy)
    _, rows, distances = MultiIndex(codes, k=2).search(codes[:1], reach=np.array([64]))
    assert (rows.tolist(), distances.tolist()) == ([0, 1], [0, 5])
    assert radii == [0, 0, 0, 0, 1, 1]
    MultiIndex(codes, k=2).search(codes[:1], reach=np.array([2]))
    assert radii[6:] == [0, 0, 0]


def test_handles_nulls_duplicates_and_mixed_code_lengths(spark):
    valid_codes = [(1, b"\xff\xff"), (2, b""), (3, b"\x01\x00\x80"), (4, b"\x00")]
    df = create_literal_df(
        spark, [*valid_codes, valid_codes[0], (5, None), (None, b"\x00")], CODES_SCHEMA
    )
    df = with_clashing_columns(df)
    assert collect_sorted_rows(nearest_codes(df, df)) == brute_force_search(
        valid_codes, valid_codes, 10
    )


def test_empty_codes_or_queries_return_no_rows(spark):
    df = create_literal_df(spark, [(1, b"a")], CODES_SCHEMA)
    assert nearest_codes(df, df.limit(0)).isEmpty()
    assert nearest_codes(df.limit(0), df).isEmpty()


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [[0.5, -1.0, None, float("nan"), 0.0, 2.0], [], None]
    encoded_df = create_literal_df(spark, zip(vectors), "vector array<float>").select(
        sign_code("vector")
    )
    assert [code for (code,) in encoded_df.collect()] == [
        bytes([0b1000_0100]),
        None,
        None,
    ]
