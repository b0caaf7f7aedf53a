"""Exact per-group operations that never collect a whole group into one task."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName
from footfall.operators.ordered import with_running_sums
from footfall.scratch import materialize
from footfall.session import HOT_KEY_ROWS, get_parallelism


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key in ascending `order`, plus any per-key `aggregates`.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    The remaining columns break ties, so the result does not depend on input order.
    """
    used_cols = {*keys, *(column for column in order if isinstance(column, str))}
    sort_key = F.struct(*order, *(name for name in df.columns if name not in used_cols))
    return (
        df.groupBy(*keys)
        .agg(F.min(sort_key).alias("_first"), *named(aggregates))
        .select(
            *(name if name in keys else f"_first.{name}" for name in df.columns),
            *aggregates,
        )
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each group's distinct non-null values for computing exact quantiles.

    `last_place` is the group's cumulative count up to and including the value, and `group_size`
    is its total non-null count. See `value_at_rank`.
    """
    is_total = F.isnull(value_col)
    # The subtotal row has a null value and sorts first, so a running sum propagates it to all rows.
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupingSets([[*keys, value_col], [*keys]], *keys, value_col)
        .count()
        .select(
            *keys,
            value_col,
            F.when(is_total, 0).otherwise(F.col("count")).alias("_rows"),
            F.when(is_total, F.col("count")).otherwise(0).alias("_total"),
        )
    )
    ranked = with_running_sums(
        materialize(histogram),
        keys,
        [value_col],
        last_place="_rows",
        group_size="_total",
    )
    return ranked.filter(~is_total).drop("_rows", "_total")


def value_at_rank(value_col: str, rank_expr: str) -> Column:
    """Aggregate `rank_distinct_values` rows to the value at `rank_expr` (SQL over `group_size`)."""
    return F.expr(f"min({value_col}) FILTER (WHERE last_place >= {rank_expr})")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row `count_col` times, distributing large counts across tasks."""
    spark = df.sparkSession
    chunk_size = HOT_KEY_ROWS.of(spark)
    output_cols = [name for name in df.columns if name != count_col]
    small_df = df.filter(f"{count_col} BETWEEN 1 AND {chunk_size}").withColumn(
        "_done", F.lit(0)
    )
    large_df = (
        df.filter(f"{count_col} > {chunk_size}")
        .withColumn(
            "_done", F.expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size}L))")
        )
        .repartition(get_parallelism(spark), *output_cols, "_done")
    )
    copy_index = F.expr(
        f"explode(sequence(1L, least({count_col} - _done, {chunk_size}L)))"
    )
    return small_df.union(large_df).withColumn("_copy", copy_index).select(*output_cols)
