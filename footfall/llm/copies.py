"""Count distinct articles, using MinHash sketches to detect duplicates and near-duplicates."""

from collections.abc import Iterable
from functools import lru_cache
from heapq import nsmallest
from itertools import pairwise
from zlib import crc32

# Text shared by this many distinct articles is template text. Counts are capped at this value.
MIN_TEMPLATE_ARTICLES = 6
_SKETCH_SIZE = 64
# The Jaccard similarity of two texts that each share half of their word bigrams with the other.
_NEAR_COPY_SIMILARITY = 1 / 3


def sketch(text: str) -> str:
    """Return a bottom-k MinHash sketch: the smallest CRC32 hashes of the text's word bigrams."""
    hashes = set(map(crc32, map(b" ".join, pairwise([b"", *text.encode().split()]))))
    return " ".join(
        [f"{bigram_hash:x}" for bigram_hash in nsmallest(_SKETCH_SIZE, hashes)]
    )


def count_articles(
    partial_counts: Iterable[tuple[int, frozenset[str]]],
) -> tuple[int, frozenset[str]]:
    """Merge distinct article counts. A count below the cap includes one sketch per article."""
    sketches = set()
    for count, partial_sketches in partial_counts:
        if count >= MIN_TEMPLATE_ARTICLES:
            return MIN_TEMPLATE_ARTICLES, frozenset()
        sketches |= partial_sketches
    return _count_distinct_sketches(frozenset(sketches))


@lru_cache(64)
def _count_distinct_sketches(sketches: frozenset[str]) -> tuple[int, frozenset[str]]:
    distinct: dict[str, set[int]] = {}
    for candidate in sorted(sketches):
        hashes = {int(hex_hash, 16) for hex_hash in candidate.split()}
        if not any(_are_near_duplicates(hashes, seen) for seen in distinct.values()):
            distinct[candidate] = hashes
            if len(distinct) == MIN_TEMPLATE_ARTICLES:
                return MIN_TEMPLATE_ARTICLES, frozenset()
    return max(1, len(distinct)), frozenset(distinct)


def _are_near_duplicates(left: set[int], right: set[int]) -> bool:
    union_sketch = sorted(left | right)[:_SKETCH_SIZE]
    return len(left.intersection(right, union_sketch)) >= _NEAR_COPY_SIMILARITY * len(
        union_sketch
    )
