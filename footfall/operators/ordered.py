"""Skew-aware window operations over ordered rows.

Non-skewed keys use a standard window and one shuffle. Rows with hot keys are range-partitioned
and sorted across all tasks, whether they span years, share a timestamp or are exact duplicates.
Each partition then receives the boundary rows or aggregates it needs from the others.

The input is scanned more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import (
    detect_hot_keys,
    is_hot_key,
    estimate_partition_count,
)
from footfall.scratch import checkpoint
from footfall.session import HOT_KEY_ROWS

_Transform = Callable[[DataFrame], DataFrame]


def sort_balanced(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally, allowing ties and even exact duplicates to be split across partitions."""
    tiebreaker = F.xxhash64(*df.columns, F.spark_partition_id())
    return (
        df.withColumn("_tiebreak", tiebreaker)
        .repartitionByRange(estimate_partition_count(df), *order, "_tiebreak")
        .drop("_tiebreak")
        .sortWithinPartitions(*order)
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based row number by `order` without a single-partition sort.

    Output partitions, and the rows within them, are ordered by row number.
    """
    sorted_df = _sort_into_ranges(df, order)
    partition_stats = sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*"))
    offsets, cumulative_count = {}, 0
    for partition_id, first_row_id, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = cumulative_count + 1 - first_row_id
        cumulative_count += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    row_number = F.expr(f"_row + array({offsets_sql})[_range]")
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_row")


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **column_specs: tuple[str, int],
) -> DataFrame:
    """Add lag and lead columns per key, each specified as `name=(column, offset)`.

    Offset -1 is the previous row and 1 is the next. Offsets outside the key's rows yield null.
    """

    def apply_window(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return input_df.withColumns(
            {
                name: (F.lead if offset > 0 else F.lag)(column, abs(offset)).over(
                    window
                )
                for name, (column, offset) in column_specs.items()
            }
        )

    def apply_to_hot_keys(hot_df: DataFrame) -> DataFrame:
        # Replicate boundary rows into adjacent blocks, then drop the copies after the window.
        max_offset = max(abs(offset) for _, offset in column_specs.values())
        block_size = max(max_offset, HOT_KEY_ROWS.of(df.sparkSession))
        block_ids = F.expr(
            f"sequence((_place - {max_offset}) div {block_size}, (_place + {max_offset}) div {block_size})"
        )
        partitioned_df = (
            with_global_row_number(hot_df, [*keys, *order], "_place")
            .withColumn("_block", F.explode(block_ids))
            .repartition(estimate_partition_count(hot_df), "_block")
        )
        return (
            apply_window(partitioned_df, ["_block", *keys], ["_place"])
            .filter(f"_block = _place div {block_size}")
            .drop("_block", "_place")
        )

    return _apply_with_skew_handling(
        df,
        keys,
        lambda input_df: apply_window(input_df, keys, order),
        apply_to_hot_keys,
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **column_specs: str
) -> DataFrame:
    """Add running sums per key, each specified as `name=column`. Columns must be non-null."""
    return _with_running_aggregate(
        df, keys, order, column_specs, F.sum, lambda acc, x: F.coalesce(acc + x, x)
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **column_specs: str
) -> DataFrame:
    """Add running maximums per key, each specified as `name=column`."""
    return _with_running_aggregate(df, keys, order, column_specs, F.max, F.greatest)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column_specs: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def apply_window(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {
                name: aggregate(column).over(window)
                for name, column in column_specs.items()
            }
        )

    def apply_to_hot_keys(hot_df: DataFrame) -> DataFrame:
        sorted_df = _sort_into_ranges(hot_df, [*keys, *order])
        join_key = F.struct(*keys, "_range").alias("_stretch")
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Sorting yields fewer (key, range) pairs than hot keys plus ranges: under two per task.
        prefix_aggregates = (
            sorted_df.groupBy(*keys, "_range")
            .agg(
                *(
                    aggregate(column).alias(name)
                    for name, column in column_specs.items()
                )
            )
            .select(
                join_key,
                *(
                    aggregate(name).over(preceding_window).alias(f"_before_{name}")
                    for name in column_specs
                ),
            )
        )
        partitioned_df = sorted_df.repartitionById(
            estimate_partition_count(hot_df), "_range"
        )
        return (
            apply_window(partitioned_df, ["_range", *keys], ["_row"])
            .select("*", join_key)
            .join(F.broadcast(prefix_aggregates), "_stretch")
            .withColumns(
                {
                    name: combine(F.col(f"_before_{name}"), F.col(name))
                    for name in column_specs
                }
            )
            .drop(
                "_stretch",
                "_range",
                "_row",
                *(f"_before_{name}" for name in column_specs),
            )
        )

    return _apply_with_skew_handling(
        df,
        keys,
        lambda input_df: apply_window(input_df, keys, order),
        apply_to_hot_keys,
    )


def _apply_with_skew_handling(
    df: DataFrame, keys: Sequence[str], default_fn: _Transform, hot_key_fn: _Transform
) -> DataFrame:
    hot_keys = detect_hot_keys(df, keys)
    if not hot_keys:
        return default_fn(df)
    is_hot = is_hot_key(keys, hot_keys)
    return default_fn(df.filter(~is_hot)).unionByName(hot_key_fn(df.filter(is_hot)))


def _sort_into_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally, adding the partition id as `_range` and an increasing row id as `_row`.

    Spark samples to choose range boundaries; checkpointing keeps them consistent across reads.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(sort_balanced(df, order).withColumns(id_cols))
