import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm import golay
from footfall.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from footfall.session import EDGES_PER_TASK, create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_golay_code_covers_every_syndrome_exactly_once(spark):
    flips = golay.flips_by_syndrome(spark, golay.COVERING_RADIUS)
    assert collect_sorted_rows(flips.groupBy(F.size("flips")).count()) == [
        (1, 1 << golay.CHECK_BITS)
    ]
    assert flips.filter(
        golay.syndrome(F.col("flips")[0]) != F.col("syndrome")
    ).isEmpty()


@pytest.mark.parametrize(
    "max_distance, anchor_size",
    [(0, 4096), (1, 4096), (2, 4096), (3, 4096), (2, 20), (2, 1)],
)
def test_edges_preserve_connected_components_at_any_bucket_size(
    spark, max_distance, anchor_size
):
    rng = random.Random(anchor_size)
    fingerprints = {0, (1 << 64) - 1}
    for cluster in range(250):
        centre = rng.getrandbits(64)
        for _ in range(150 if cluster == 0 else 3):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = create_literal_df(
        spark, zip(map(signed, fingerprints)), "fingerprint long"
    )
    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, anchor_size
    ).collect()
    actual = [(source % (1 << 64), target % (1 << 64)) for source, target in edges]
    assert find_connected_components(fingerprints, actual) == find_connected_components(
        fingerprints, expected
    )


@pytest.mark.parametrize("edges_per_task", [2, 1000])
def test_groups_match_brute_force(spark, as_if_large, configure, edges_per_task):
    configure(EDGES_PER_TASK.setting, edges_per_task)
    long_text = generate_text("long", 3000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "É é",
        "é é",
        "a b c d",
        "x " * 100_000,
    ]
    texts += [f"{long_text} {generate_text(n, n % 9)}" for n in range(40)] + [
        generate_text(n, 30) for n in range(40)
    ]
    texts += [generate_text("copied", 20)] * 60
    fingerprints = list(map(plain_simhash, texts))
    pairs = combinations(range(len(texts)), 2)
    expected = find_connected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    assert len({fingerprints[n] for n, group in expected.items() if group == 10}) > 5
    groups_df = near_duplicate_groups(with_clashing_columns(documents(spark, texts)))
    assert collect_sorted_rows(groups_df) == [
        (n, signed(fingerprints[n]), expected[n]) for n in range(len(texts))
    ]


def test_deduplication_keeps_smallest_id_per_group(spark):
    rows = [
        (None, "a b c"),
        (7, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (4, "d e f"),
        (9, None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (3,),
        (4,),
        (9,),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
