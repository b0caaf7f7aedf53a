"""Near-duplicate detection: SimHash fingerprints, joined on the anchor points of a covering code.

The anchors are the Golay codewords over 23 bits of a fingerprint. Each fingerprint has one home
anchor within the covering radius, and is also replicated to every anchor within that radius plus
the distance threshold. By the triangle inequality, all its neighbours are replicated to its home
anchor (Afrati et al., "Fuzzy joins using MapReduce", 2012).

An anchor with too many fingerprints, because the corpus is large or contains a large cluster of
near duplicates, is subdivided on the next 23 bits and then on the last 18. All blocks share one
budget for distance beyond the covering radius, so at a threshold of 2 the replication factor is
about 22, 61 or 119, across 2^12, 2^24 or 2^36 anchors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from footfall.functions.columns import ColumnOrName
from footfall.llm import golay
from footfall.llm.columns import apply_arrow_udf, utf8
from footfall.operators.graph import connected_components, label_components
from footfall.operators.groups import union_all
from footfall.operators.skew import lookup
from footfall.scratch import materialize
from footfall.session import get_parallelism

_BLOCKS = 3
# Anchors are grouped into buckets so that many small anchors share one Python UDF call.
_FINGERPRINTS_PER_BUCKET = 4_000
_BUCKETS_PER_TASK = 4


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text after lowercasing ASCII letters.

    A bit is set if it is set in the XXH64 (seed 42) of over half the word shingles. A text shorter
    than a shingle counts as one shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = b"".join(
            [xxh64_digest(b" ".join(shingle), 42) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority), signed=True)

    return apply_arrow_udf(compute_fingerprint, utf8(text), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_anchor_size: int = 4096,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    labelled with its smallest id. Texts are read once and never shuffled, and fingerprints stay
    deduplicated until the final join. Duplicate rows are preserved in the result. A row with a null
    id is linked like any other, but is ignored when choosing the component label.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(
        nodes.selectExpr("node AS fingerprint"), max_distance, max_anchor_size
    )
    linked_nodes = materialize(connected_components(edges).join(nodes, "node"))
    labels = linked_nodes.groupBy("component").agg(F.min("first_id").alias("name"))
    components = nodes.join(
        lookup(linked_nodes, labels, ["component"]).select("node", "name"),
        "node",
        "left",
    ).selectExpr("node", "coalesce(name, first_id) AS component_id")
    return lookup(fingerprints, components, ["node"]).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, plus rows with a null id."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(
        groups.filter("doc_id <> component_id").select("doc_id").distinct()
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_anchor_size: int
) -> DataFrame:
    """Link distinct `fingerprint` values into the same components as all close pairs would.

    An anchor with more than `max_anchor_size` fingerprints is subdivided on the next block of bits.
    """

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        forest = label_components(_find_close_pairs(bucket, max_distance))
        return forest.rename_columns(["source", "target"])

    # A few input bytes fan out to about 100 rows, so file size is a poor guide to partition count.
    n_tasks = get_parallelism(fingerprints.sparkSession)
    members = _assign_anchors(
        fingerprints.repartition(n_tasks, "fingerprint"), max_distance, max_anchor_size
    )
    n_buckets = max(
        _BUCKETS_PER_TASK * n_tasks, fingerprints.count() // _FINGERPRINTS_PER_BUCKET
    )
    bucketed = members.withColumn(
        "bundle", F.pmod(F.xxhash64("anchor"), F.lit(n_buckets))
    )
    return bucketed.groupBy("bundle").applyInArrow(
        build_bucket_edges, "source long, target long"
    )


def _assign_anchors(
    fingerprints: DataFrame, max_distance: int, max_anchor_size: int
) -> DataFrame:
    """Return one row per fingerprint and anchor, with the distance budget used in `spent`.

    Fingerprints that still share an anchor after the last block are distinct points in a small
    Hamming ball over all 64 bits, so their count is bounded regardless of corpus size.
    """
    flips = golay.flips_by_syndrome(
        fingerprints.sparkSession, golay.COVERING_RADIUS + max_distance
    )
    finalized = []
    members = fingerprints.selectExpr("fingerprint", "1L AS anchor", "0 AS spent")
    for block in range(_BLOCKS):
        if block:
            sizes = members.groupBy("anchor").count()
            skewed_anchors = materialize(
                sizes.filter(f"count > {max_anchor_size}").select("anchor")
            )
            if skewed_anchors.isEmpty():
                break
            finalized.append(lookup(members, skewed_anchors, ["anchor"], "left_anti"))
            members = lookup(members, skewed_anchors, ["anchor"], "left_semi")
        members = _extend_anchors(members, block, flips).filter(
            f"spent <= {max_distance}"
        )
    return union_all(*finalized, members)


def _extend_anchors(members: DataFrame, block: int, flips: DataFrame) -> DataFrame:
    """Extend each member's `anchor` with every codeword near the given block of its fingerprint."""
    shifted = F.shiftrightunsigned("fingerprint", block * golay.WORD_BITS)
    word = shifted.bitwiseAND((1 << golay.WORD_BITS) - 1)
    codeword_index = F.shiftright(word.bitwiseXOR(F.col("flip")), golay.CHECK_BITS)
    anchor = F.shiftleft("anchor", golay.WORD_BITS - golay.CHECK_BITS) + codeword_index
    budget_used = F.col("spent") + F.greatest(
        F.bit_count("flip") - golay.COVERING_RADIUS, F.lit(0)
    )
    return (
        members.withColumn("syndrome", golay.syndrome(word))
        .join(F.broadcast(flips), "syndrome")
        .withColumn("flip", F.explode("flips"))
        .select("fingerprint", anchor.alias("anchor"), budget_used.alias("spent"))
    )


def _find_close_pairs(members: pa.Table, max_distance: int) -> pa.Table:
    """Find close pairs by comparing each fingerprint with later members of its home anchor."""
    members = members.sort_by([("anchor", "ascending"), ("spent", "ascending")])
    anchors = members["anchor"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    home_rows = np.flatnonzero(members["spent"].to_numpy() == 0)
    n_candidates = (
        np.searchsorted(anchors, anchors[home_rows], side="right") - home_rows - 1
    )
    order = np.argsort(n_candidates)
    home_rows, n_candidates, home_bits = (
        home_rows[order],
        n_candidates[order],
        bits[home_rows[order]],
    )

    sources = [fingerprints[:0]]
    targets = [fingerprints[:0]]
    for offset in range(1, n_candidates.max(initial=0) + 1):
        start = np.searchsorted(n_candidates, offset)
        distances = np.bitwise_count(
            home_bits[start:] ^ bits[offset:][home_rows[start:]]
        )
        matched_rows = home_rows[start:][distances <= max_distance]
        sources.append(fingerprints[matched_rows])
        targets.append(fingerprints[matched_rows + offset])
    return pa.table(
        {"source": np.concatenate(sources), "target": np.concatenate(targets)}
    )
