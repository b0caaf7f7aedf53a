"""Temporal joins that avoid a per-key Cartesian product.

Both sides are unioned into one timeline per key and scanned in a single ordered pass. Cost scales
with the sum of their sizes, whereas a join with a time condition scales with their product.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import TICK, latest_first, to_micros
from footfall.operators.ordered import with_running_max, with_running_sums

# On equal timestamps, right rows sort before the left rows that look them up.
_TIMELINE_ORDER = ("_at", "_asks")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    With `forward`, match the earliest right row at or after it instead. The match must be within
    `tolerance`. `right_df` must be unique by key and timestamp.
    """
    to_sort_key = latest_first if forward else F.unix_micros
    value_cols = [name for name in right_df.columns if name not in keys]
    right_struct = F.struct(to_sort_key(right_time_col).alias("_at"), *value_cols)
    timeline_df = _build_timeline(
        left_df.withColumn("_at", to_sort_key(left_time_col)),
        right_df.select(
            *keys,
            to_sort_key(right_time_col).alias("_at"),
            right_struct.alias("_point"),
        ),
    )
    return (
        with_running_max(timeline_df, keys, _TIMELINE_ORDER, _nearest="_point")
        .filter("_asks")
        .withColumn(
            "_match",
            F.expr(f"if(_at - _nearest._at <= {to_micros(tolerance)}, _nearest, null)"),
        )
        .select(*left_df.columns, *(f"_match.{name}" for name in value_cols))
    )


def with_sums_in_range(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    **sum_cols: str,
) -> DataFrame:
    """Add per-key sums of `right_df` columns over a time range around each left row.

    Specify sums as `name=column`. The range is [time - `before`, time + `after`], inclusive.
    Values are added on entering the range and subtracted on leaving it, so the summed columns
    should be integers or decimals, which cancel exactly.
    """
    time_micros = F.unix_micros(time_col)
    delta_cols = {name: f"_change_{name}" for name in sum_cols}

    def build_delta(offset: timedelta, sign: Callable[[str], Column]) -> Column:
        signed_cols = (
            sign(column).alias(delta_cols[name]) for name, column in sum_cols.items()
        )
        return F.struct((time_micros + to_micros(offset)).alias("_at"), *signed_cols)

    boundary_deltas = F.array(
        build_delta(-after, F.positive), build_delta(before + TICK, F.negative)
    )
    timeline_df = _build_timeline(
        left_df.withColumns(
            {
                "_at": time_micros,
                **dict.fromkeys(delta_cols.values(), F.lit(0).cast("byte")),
            }
        ),
        right_df.select(*keys, F.inline(boundary_deltas)),
    )
    return (
        with_running_sums(timeline_df, keys, _TIMELINE_ORDER, **delta_cols)
        .filter("_asks")
        .select(*left_df.columns, *sum_cols)
    )


def _build_timeline(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.withColumn("_asks", F.lit(True)).unionByName(
        right_df.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
