"""Exact top-k search over binary codes by incremental multi-index hashing.

Codes are split into 16-bit segments, each with its own hash table. Each probe increases the radius
in one table and extends the covered Hamming distance by one: a code that is still unseen after
`n` such probes differs in at least `n` bits. A query therefore stops as soon as its k-th verified
distance is below the number of probes (Norouzi, Punjani and Fleet, 2014).

Spark hash-partitions the codes into shards and the queries into blocks, both of bounded size. Each
task indexes one shard and searches it for one block, and a window merges the per-shard results. In
isolation, a shard would have to expand its radii to its local k-th distance, which is far larger
than the global one. So a first pass over the smallest radii of all shards gives each query a
verified upper `bound`, and the second pass stops expanding once that is covered.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column
from footfall.llm.columns import apply_arrow_udf
from footfall.scratch import materialize

_SEGMENT_BITS = 16
_SEGMENT_VALUES = 1 << _SEGMENT_BITS
# Limit on the probes, and approximate limit on the candidates, that a task holds in memory at once.
_MAX_WORK_PER_BATCH = 1 << 20
# Maximum segment radius in the first pass.
_FIRST_PASS_RADIUS = 1
_EMPTY_SLOT = np.iinfo(np.int64).max


def sign_code(vector: ColumnOrName) -> Column:
    """Quantize to one bit per component, set if positive. Null or empty vectors return null."""

    def pack(components: list[float | None] | None) -> bytes | None:
        return (
            np.packbits(np.array(components, float) > 0).tobytes()
            if components
            else None
        )

    return apply_arrow_udf(pack, as_column(vector), "binary")


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, `rank`, `neighbour_id` and `distance`.

    Both inputs have a long `id` and a binary `code`; rows where either is null are ignored, and the
    rest are deduplicated. Shorter codes are zero-padded. Ties go to the smaller id, and a query
    that is also in `codes` matches itself. Queries with the same id share one ranking.
    """
    codes, queries = (
        materialize(df.select(F.col("id").cast("long"), "code").dropna().distinct())
        for df in (codes, queries)
    )
    n_shards = max(1, ceil(codes.count() / shard_rows))
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(ceil(queries.count() / block_rows), 1)
    n_shards = max(n_shards, ceil(parallelism / n_blocks))

    def replicate_and_group(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ):
        bucketed = df.withColumn(hash_col, F.expr(f"pmod(hash(id, code), {n_buckets})"))
        replicated = bucketed.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
        )
        return replicated.repartition(n_shards * n_blocks, "shard", "block").groupBy(
            "shard", "block"
        )

    def find_top_k(bounded_queries: DataFrame, max_radius: int) -> DataFrame:
        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard.sort_by("id"), block, k, max_radius)

        candidates = (
            replicate_and_group(codes, "shard", n_shards, "block", n_blocks)
            .cogroup(
                replicate_and_group(
                    bounded_queries, "block", n_blocks, "shard", n_shards
                )
            )
            .applyInArrow(search, "query_id long, neighbour_id long, distance int")
        )
        rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "neighbour_id", "distance").filter(
            f"rank <= {k}"
        )

    first_pass = find_top_k(
        queries.withColumn("bound", F.lit(None).cast("int")), _FIRST_PASS_RADIUS
    )
    bounds = first_pass.filter(f"rank = {k}").selectExpr(
        "query_id AS id", "distance AS bound"
    )
    return find_top_k(queries.join(bounds, "id", "left"), _SEGMENT_BITS)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, max_radius: int
) -> pa.Table:
    packed = shard["code"].to_pylist() + block["code"].to_pylist()
    n_segments = max(1, ceil(max(map(len, packed)) / 2))
    segments = (
        np.array(packed, f"S{2 * n_segments}").view(np.uint16).reshape(-1, n_segments)
    )
    index = MultiIndex(segments[: len(shard)], min(k, len(shard)))
    bounds = block["bound"].fill_null(n_segments * _SEGMENT_BITS).to_numpy()
    max_distances = np.minimum(bounds, n_segments * (max_radius + 1) - 1)
    query_idx, row_idx, distances = index.search(segments[len(shard) :], max_distances)
    columns = [
        block["id"].take(query_idx),
        shard["id"].take(row_idx),
        distances.astype(np.int32),
    ]
    return pa.table(columns, ["query_id", "neighbour_id", "distance"])


class MultiIndex:
    """A top-`k` search index with one hash table per column of a matrix of 16-bit segments."""

    def __init__(self, codes: np.ndarray, k: int):
        self._k = k
        self._rows = _limit_duplicates(codes, k)
        self._segments = np.ascontiguousarray(codes[self._rows].T)
        self._tables = [_SegmentTable(segment) for segment in self._segments]

    def search(self, queries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and distance of up to `k` matches per query.

        Results are exact up to the Hamming distance given for each query in `reach`.
        """
        # Each match is packed into an int64: distance in the high 32 bits, row index in the low 32.
        top_k = np.full((len(queries), self._k), _EMPTY_SLOT)
        active_queries = np.arange(len(queries) if self._k else 0)
        next_radius = np.zeros(len(self._tables), np.uint8)
        n_probes = 0
        while active_queries.size:
            column = n_probes % len(self._tables)
            keys = queries[active_queries, column]
            for key_idx, candidates in self._tables[column].probe(
                keys, next_radius[column]
            ):
                self._verify(
                    queries, active_queries[key_idx], candidates, next_radius, top_k
                )
            next_radius[column] += 1
            n_probes += 1
            bounds = np.minimum(top_k[active_queries, -1] >> 32, reach[active_queries])
            active_queries = active_queries[bounds >= n_probes]
        is_filled = top_k != _EMPTY_SLOT
        return (
            is_filled.nonzero()[0],
            top_k[is_filled] & 0xFFFF_FFFF,
            top_k[is_filled] >> 32,
        )

    def _verify(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        candidates: np.ndarray,
        next_radius: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        """Compute full Hamming distances and merge previously unseen candidates into `top_k`."""
        distances = np.zeros(len(candidates), np.int64)
        is_new = np.ones(len(candidates), bool)
        for query_segment, code_segment, radius in zip(
            queries.T, self._segments, next_radius
        ):
            segment_distances = np.bitwise_count(
                query_segment[query_idx] ^ code_segment[candidates]
            )
            distances += segment_distances
            is_new &= segment_distances >= radius
        matches = distances << 32 | self._rows[candidates]
        is_better = is_new & (matches < top_k[query_idx, -1])

        updated_queries = np.unique(query_idx[is_better])
        match_queries = np.concatenate(
            [query_idx[is_better], np.repeat(updated_queries, self._k)]
        )
        matches = np.concatenate([matches[is_better], top_k[updated_queries].ravel()])
        order = np.lexsort((matches, match_queries))
        group_starts = np.searchsorted(match_queries[order], updated_queries)
        top_k[updated_queries] = matches[order][
            group_starts[:, None] + np.arange(self._k)
        ]


class _SegmentTable:
    """An inverted index from the values of one segment to row indices."""

    def __init__(self, values: np.ndarray):
        self._rows = np.argsort(values, kind="stable").astype(np.int32)
        self._sizes = np.bincount(values, minlength=_SEGMENT_VALUES)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def probe(
        self, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (index in `keys`, row index) at exactly Hamming distance `radius`."""
        flips = np.flatnonzero(np.bitwise_count(np.arange(_SEGMENT_VALUES)) == radius)
        batch_size = _MAX_WORK_PER_BATCH // len(flips)
        for start in range(0, len(keys), batch_size):
            buckets = keys[start : start + batch_size, None] ^ flips
            key_idx, flip_idx = np.nonzero(self._sizes[buckets])
            buckets = buckets[key_idx, flip_idx]
            splits = (
                np.flatnonzero(
                    np.diff(np.cumsum(self._sizes[buckets]) // _MAX_WORK_PER_BATCH)
                )
                + 1
            )
            for chunk_key_idx, chunk_buckets in zip(
                np.split(start + key_idx, splits), np.split(buckets, splits)
            ):
                sizes = self._sizes[chunk_buckets]
                offsets = np.repeat(
                    self._starts[chunk_buckets] - (np.cumsum(sizes) - sizes), sizes
                )
                yield np.repeat(chunk_key_idx, sizes), self._rows[
                    offsets + np.arange(len(offsets))
                ]


def _limit_duplicates(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the first `k` row indices per code. Later duplicates cannot rank in the top `k`."""
    order = np.lexsort(codes.T)
    is_excess = np.zeros(len(codes), bool)
    is_excess[order[k:]] = (codes[order[k:]] == codes[order[: len(codes) - k]]).all(
        axis=1
    )
    return np.flatnonzero(~is_excess)
