"""Task-local parts of a word-level sparse suffix tree: leaf selection and subtree construction.

A window is a run of `min_words` words. Each window selects the suffix whose leading words have the
smallest hash (its minimizer), so equal windows select the same offset and neighbouring windows
usually select the same suffix. Only selected suffixes become leaves. A leaf's context is the text
of the windows that selected it, and its `lead` is the number of context words before the suffix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Prefix lengths in words. A leaf's `path` holds one hash byte for each.
PREFIX_WORDS = (1, 2, 3, 4, 6, 8, 12, 16)

_LOW_32_BITS_MASK = np.uint64(0xFFFF_FFFF)


def select_suffixes(words: list[bytes], min_words: int) -> dict[str, np.ndarray]:
    """Return the leaves of one document, which must contain at least `min_words` words.

    `start` and `length` locate each leaf's context, and `context` is its hash.
    """
    prefix_len = _guaranteed_prefix_words(min_words)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hash_sums = np.cumulative_sum(hashes, include_initial=True)
    minimizers = _sliding_argmin(
        hash_sums[prefix_len:] - hash_sums[:-prefix_len], min_words - prefix_len + 1
    )
    suffixes, starts, n_windows = np.unique(
        minimizers, return_index=True, return_counts=True
    )
    lengths = n_windows + min_words - 1

    prefix_ends = suffixes[:, None] + np.minimum(PREFIX_WORDS, prefix_len)
    path_bytes = (hash_sums[prefix_ends] - hash_sums[suffixes, None]).astype(np.uint8)
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    contexts = np.array(
        [xxh3_64_intdigest(hashes[start:end]) for start, end in spans], np.uint64
    )
    return {
        "path": path_bytes.view(">i8").ravel().astype(np.int64),
        "context": contexts.view(np.int64),
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
        "lead": (suffixes - starts).astype(np.int32),
    }


def _guaranteed_prefix_words(min_words: int) -> int:
    """Return how many words of a selected suffix are guaranteed to lie inside its window."""
    return min(PREFIX_WORDS[-1], (min_words + 2) // 3)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum, by upper 32 bits, in each run of `width` hashes."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


class Subtree:
    """A compacted trie over the rows of a matrix of word ids.

    It is stored as the sorted leaves and the longest common prefix (LCP) length of each adjacent
    pair. An internal node is a maximal run of leaves that share a prefix down to its depth.
    """

    def __init__(self, rows: np.ndarray):
        self._leaves = np.argsort(rows.view(f"V{rows[0].nbytes}").ravel())
        differs = np.diff(rows[self._leaves], axis=0) != 0
        self._branch_depths = np.where(
            differs.any(axis=1), differs.argmax(axis=1), rows.shape[1]
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each row's shallowest node that is at least `depth` words deep."""
        node_ids = np.empty_like(self._leaves)
        node_ids[self._leaves] = np.cumulative_sum(
            self._branch_depths < depth, include_initial=True
        )
        return node_ids


def subtree_repeats(leaves: pa.Table, min_words: int) -> pa.Table:
    """Return the maximal spans of each leaf's context that are repeated from one earlier document.

    The leaves below an internal node share that node's words and diverge after them. A second trie
    over their reversed left contexts gives how far the match extends to the left. Wherever the two
    depths add up to `min_words`, the leaves share that window.
    """
    leaves = leaves.sort_by("first_id")
    words = pc.split_pattern(leaves["words"].combine_chunks(), " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    bounds = words.offsets.to_numpy()
    left_lengths = leaves["lead"].to_numpy()
    suffixes = bounds[:-1] + left_lengths
    right_lengths = bounds[1:] - suffixes

    def build_trie(starts: np.ndarray, direction: int, lengths: np.ndarray) -> Subtree:
        steps = np.arange(min_words)
        rows = word_ids.take(starts[:, None] + direction * steps, mode="clip")
        return Subtree(np.where(steps < lengths[:, None], rows, -1))

    right_trie = build_trie(suffixes, 1, right_lengths)
    left_trie = build_trie(suffixes - 1, -1, left_lengths)
    # For each window of each leaf, the index of the first leaf that contains the same window.
    first_leaf = np.full((len(leaves), left_lengths.max() + 2), -1)
    for n_left in range(left_lengths.max() + 1):
        eligible = np.flatnonzero(
            (left_lengths >= n_left) & (right_lengths >= min_words - n_left)
        )
        window_keys = right_trie.nodes_at(min_words - n_left) * len(
            leaves
        ) + left_trie.nodes_at(n_left)
        _, first_idx, inverse = np.unique(
            window_keys[eligible], return_index=True, return_inverse=True
        )
        first_leaf[eligible, left_lengths[eligible] - n_left] = eligible[first_idx][
            inverse
        ]

    run_starts = np.flatnonzero(np.diff(first_leaf.ravel(), prepend=-1))
    n_windows = np.diff(run_starts, append=first_leaf.size)
    leaf_idx, offset = np.divmod(run_starts, first_leaf.shape[1])
    source_idx = first_leaf[leaf_idx, offset]
    source_ids = leaves["first_id"].to_numpy()[source_idx]
    spans = {
        "path": leaves["path"].take(leaf_idx),
        "context": leaves["context"].take(leaf_idx),
        "skip": offset.astype(np.int32),
        "n_words": (n_windows + min_words - 1).astype(np.int32),
        "source_id": source_ids,
    }
    is_repeat = (source_idx >= 0) & (
        source_ids < leaves["last_id"].to_numpy()[leaf_idx]
    )
    return pa.table(spans).filter(is_repeat)
