"""Frequent sequential pattern mining for patterns of two to four items, with gaps allowed.

Each distinct sequence is stored as one row with a count. Patterns grow one item at a time by
extending each frequent prefix with the items after its first match. Counts are aggregated
map-side, so only partial counts are shuffled rather than one row per sequence and pattern.

MLlib's PrefixSpan requires each full sequence in one row, which fails for very long sequences.
However, a sequence contains a-b-c-d if and only if the first a-b match ends before the last c-d
match starts. Long sequences are therefore pruned to those matches, which preserves all patterns.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import union_all
from footfall.operators.ordered import with_running_sums
from footfall.operators.skew import lookup
from footfall.scratch import materialize
from footfall.session import ITEMS_PER_ROW


def mine_frequent_patterns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: str,
    min_support: float,
) -> DataFrame:
    """Find patterns occurring in at least `min_support` of the sequences identified by `keys`.

    Rows with a null key are ignored, and null items are excluded from patterns.
    """
    for key in keys:
        df = df.filter(F.isnotnull(key))
    item_counts = materialize(df.groupBy(*keys, item).agg(F.count("*").alias("_steps")))
    sequence_lengths = materialize(
        item_counts.groupBy(*keys).agg(F.sum("_steps").alias("_steps"))
    )
    sequence_count = sequence_lengths.count()
    is_frequent = f"_sequences >= {ceil(sequence_count * Fraction(str(min_support)))}"

    frequent_items = (
        item_counts.groupBy(item)
        .agg(F.count("*").alias("_sequences"))
        .filter(is_frequent)
    )
    steps = lookup(df, materialize(frequent_items.select(item)), [item], "left_semi")
    matches = _extend_prefixes(
        materialize(
            _count_distinct_sequences(steps, sequence_lengths, keys, order, item)
        ),
        "a",
    )
    pattern_dfs = []
    for *prefix_cols, next_col in ("ab", "abc", "abcd"):
        if pattern_dfs:
            matches = lookup(
                matches, pattern_dfs[-1].select(*prefix_cols), prefix_cols, "left_semi"
            )
        matches = _extend_prefixes(
            _project_suffixes(matches, prefix_cols[-1]), next_col
        )
        counts = matches.groupBy(*prefix_cols, next_col).agg(
            F.sum("copies").alias("_sequences")
        )
        pattern_dfs.append(materialize(counts.filter(is_frequent)))
    return union_all(*pattern_dfs).selectExpr(
        "concat_ws('>', a, b, c, d) AS pattern",
        "size(array_compact(array(a, b, c, d))) AS length",
        "_sequences AS sequences",
        f"_sequences / {sequence_count} AS support",
    )


def _extend_prefixes(matches: DataFrame, output_col: str) -> DataFrame:
    """Explode the distinct items of each sequence suffix (`rest`) into `output_col`."""
    return matches.withColumn(output_col, F.explode(F.array_distinct("rest")))


def _project_suffixes(matches: DataFrame, item_col: str) -> DataFrame:
    """Trim `rest` to the suffix after the first occurrence of the item in `item_col`."""
    suffix_start = F.array_position("rest", F.col(item_col)).cast("int") + 1
    return matches.withColumn("rest", F.slice("rest", suffix_start, F.size("rest")))


def _count_distinct_sequences(
    df: DataFrame,
    sequence_lengths: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: str,
) -> DataFrame:
    """Return each distinct sequence as the array `rest`, with its frequency as `copies`."""
    is_long = F.col("_steps") > ITEMS_PER_ROW.of(df.sparkSession)
    long_keys = materialize(sequence_lengths.filter(is_long).select(*keys))
    if long_keys.isEmpty():
        sequences = _collect_sequences(df, keys, order, item)
    else:
        short_df, long_df = (
            lookup(df, long_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        pruned_steps = _prune_steps(
            materialize(_number_steps(long_df, keys, order, item)), keys
        )
        pruned_sequences = _collect_sequences(pruned_steps, keys, ["place"], "item")
        sequences = _collect_sequences(short_df, keys, order, item).union(
            pruned_sequences
        )
    return sequences.groupBy("rest").agg(F.count("*").alias("copies"))


def _collect_sequences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], item: str
) -> DataFrame:
    sorted_steps = F.sort_array(
        F.collect_list(F.struct(*order, F.col(item).alias("_item")))
    )
    return df.groupBy(*keys).agg(sorted_steps["_item"].alias("rest")).select("rest")


def _number_steps(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], item: str
) -> DataFrame:
    numbered = with_running_sums(
        df.withColumn("_one", F.lit(1)), keys, order, place="_one"
    )
    return numbered.select(*keys, "place", F.col(item).alias("item"))


def _prune_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each item pair's first and last match: at most 2k(k + 1) steps for k distinct items."""
    item_bounds = steps.groupBy(*keys, F.col("item").alias("other")).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    positions = F.array(
        F.min("place"),
        F.expr("min(place) FILTER (WHERE place > first)"),
        F.expr("max(place) FILTER (WHERE place < last)"),
        F.max("place"),
    )
    return (
        lookup(steps, materialize(item_bounds), keys)
        .groupBy(*keys, "item", "other")
        .agg(positions.alias("places"))
        .select(*keys, "item", F.explode("places").alias("place"))
        .filter("place IS NOT NULL")
        .distinct()
    )
