"""Traversal of cursor chains, such as paginated API responses.

A link is a row with the `cursor` used to request it and the `next_cursor` it returns. Each chain
starts at the link with a null cursor and ends at a null next cursor, at a cursor with no matching
link, or when a cycle is detected. Cursors must be unique within a chain.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from footfall.operators.skew import lookup
from footfall.scratch import materialize
from footfall.session import CHAIN_LINKS_PER_TASK


def traverse_chains(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Return the links reachable from the start of each chain, with a 1-based `step`.

    Chains of at most `CHAIN_LINKS_PER_TASK` links are traversed in a single task. Longer chains
    use pointer jumping, with joins that double the distance covered on each iteration.
    """
    links = materialize(links)
    max_links = CHAIN_LINKS_PER_TASK.of(links.sparkSession)
    long_chains = (
        links.groupBy(*chain_keys).count().filter(f"count > {max_links}").drop("count")
    )
    if long_chains.isEmpty():
        return _traverse_in_memory(links, chain_keys)
    short_df = _traverse_in_memory(
        lookup(links, long_chains, chain_keys, "left_anti"), chain_keys
    )
    long_df = _traverse_by_pointer_jumping(
        lookup(links, long_chains, chain_keys, "left_semi"), chain_keys
    )
    return short_df.unionByName(long_df)


def _traverse_in_memory(links: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    def traverse_chain(group: pa.Table) -> pa.Table:
        unvisited = {
            cursor: index for index, cursor in enumerate(group["cursor"].to_pylist())
        }
        next_cursors = group["next_cursor"].to_pylist()
        path, cursor = [], None
        while cursor in unvisited:
            path.append(unvisited.pop(cursor))
            cursor = next_cursors[path[-1]]
        steps = pa.array(range(1, len(path) + 1), pa.int64())
        return group.take(pa.array(path, pa.int64())).append_column("step", steps)

    schema = StructType([*links.schema, StructField("step", LongType())])
    return links.groupBy(*chain_keys).applyInArrow(traverse_chain, schema)


def _traverse_by_pointer_jumping(
    links: DataFrame, chain_keys: Sequence[str]
) -> DataFrame:
    """Traverse by pointer jumping: `jumps` spans `stride` links, `visited` holds that many steps."""
    link_keys = [*chain_keys, "cursor"]
    links = materialize(links)
    heads = links.filter("cursor IS NULL").withColumn("step", F.lit(1).cast("long"))
    visited = heads.selectExpr(
        *chain_keys, "next_cursor AS cursor", "step + 1 AS step"
    ).dropna()
    jumps = links.selectExpr(*link_keys, "next_cursor AS target").dropna()
    stride = 1
    while True:
        next_links = visited.join(jumps, link_keys).selectExpr(
            *chain_keys, "target AS cursor", f"step + {stride} AS step"
        )
        visited = materialize(
            visited.unionByName(next_links)
            .groupBy(*link_keys)
            .agg(F.min("step").alias("step"))
        )
        stride *= 2
        if visited.filter(f"step > {stride}").isEmpty():
            return heads.unionByName(links.join(visited, link_keys))
        first_hops = jumps.selectExpr(
            *chain_keys, "cursor AS origin", "target AS cursor"
        )
        jumps = materialize(
            lookup(first_hops, jumps, link_keys).selectExpr(
                *chain_keys, "origin AS cursor", "target"
            )
        )
