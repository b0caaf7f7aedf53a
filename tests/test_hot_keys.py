"""Skew-aware operators match their naive equivalents and spread hot keys across partitions."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from footfall.operators.groups import (
    first_per_key,
    rank_distinct_values,
    repeat_rows,
    value_at_rank,
)
from footfall.operators.ordered import (
    with_lag_lead,
    with_global_row_number,
    with_running_sums,
)
from footfall.operators.skew import detect_hot_keys, lookup
from footfall.operators.temporal import as_of_join, with_sums_in_range
from footfall.scratch import materialize
from footfall.session import HOT_KEY_ROWS, create_literal_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import parse_utc

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(3)
KEYS = ["hot"] * 600 + [None] * 300 + [str(n % 100) for n in range(500)]
ROWS = [(key, _rng.randrange(40), _rng.randrange(9)) for key in KEYS] + [
    ("copy", 1, 1)
] * 700
_rng.shuffle(ROWS)


@pytest.fixture
def rows(spark):
    """Materialize ROWS to get multiple input partitions; a literal DataFrame counts as one."""
    return materialize(
        create_literal_df(spark, ROWS, "key string, time int, value int")
    )


def group_sorted_rows():
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] or "", *row[1:]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def largest_task_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_detects_only_keys_above_skew_threshold(rows):
    hashes = dict(rows.select("key", F.xxhash64("key")).distinct().collect())
    assert set(detect_hot_keys(rows, ["key"])) == {
        hashes[key] for key in ("hot", "copy", None)
    }


def test_detects_hot_key_in_highly_compressed_input(spark, configure):
    configure(HOT_KEY_ROWS.setting, HOT_KEY_ROWS.default)
    duplicates_df = materialize(
        spark.range(2_000_000).select(F.lit("copy").alias("key"))
    )
    assert len(detect_hot_keys(duplicates_df, ["key"])) == 1


def test_lag_lead(rows):
    result_df = with_lag_lead(
        rows, ["key"], ["time", "value"], back=("value", -3), on=("value", 1)
    )
    expected = Counter()
    for group in group_sorted_rows():
        values = [None] * 3 + [value for _, _, value in group] + [None]
        expected.update((*row, values[n], values[n + 4]) for n, row in enumerate(group))
    assert Counter(collect_sorted_rows(result_df)) == expected
    assert largest_task_share(result_df.filter("key = 'copy' AND back = 1")) < 0.3


def test_running_sums(rows):
    result_df = with_running_sums(rows, ["key"], ["time", "value"], total="value")
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (*row, total)
        for group in group_sorted_rows()
        for row, total in zip(group, accumulate(value for _, _, value in group))
    )
    assert largest_task_share(result_df.filter("key = 'hot' AND total >= 0")) < 0.7


def test_global_row_number_is_gapless_and_spreads_duplicates(rows):
    result_df = with_global_row_number(rows, ["time", "value"])
    assert collect_sorted_rows(result_df, "position", "time", "value") == [
        (n, *row) for n, row in enumerate(sorted(row[1:] for row in ROWS), start=1)
    ]
    assert largest_task_share(result_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, rows, how):
    labels = [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("absent", 5)]
    lookup_df = create_literal_df(spark, labels, "key string, label int")
    assert_same_rows(
        lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup_df = create_literal_df(spark, [("hot", 1)], "key string, label int")
    assert largest_task_share(lookup(rows, lookup_df, ["key"])) < 0.5


def test_first_per_key(rows):
    result_df = first_per_key(rows, ["key"], ["time"], size=F.count("*"))
    assert set(collect_sorted_rows(result_df)) == {
        (*group[0], len(group)) for group in group_sorted_rows()
    }


def test_exact_quantiles(rows):
    ranked_df = rank_distinct_values(rows, ["key"], "time")
    result_df = ranked_df.groupBy("key").agg(
        value_at_rank("time", "(group_size + 1) div 2")
    )
    assert dict(result_df.collect()) == {
        g[0][0]: g[(len(g) - 1) // 2][1] for g in group_sorted_rows()
    }


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts_df = create_literal_df(
        spark, [("many", 1001), ("one", 1), ("none", 0)], "key string, n long"
    )
    repeated_df = repeat_rows(counts_df, "n")
    assert Counter(collect_sorted_rows(repeated_df)) == {("many",): 1001, ("one",): 1}
    assert largest_task_share(repeated_df) < 0.3


def timestamp_at_minute(minute):
    return parse_utc("2021-05-01") + timedelta(minutes=minute)


LOOKUP_ROWS = [
    (key, timestamp_at_minute(n), n)
    for key in ("hot", "copy", "7")
    for n in (0, 1, 9, 10, 25, 39)
]
PROBE_ROWS = [(key, timestamp_at_minute(time)) for key, time, _ in ROWS if key]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    probe_df = create_literal_df(spark, PROBE_ROWS, "key string, asked timestamp")
    lookup_df = create_literal_df(
        spark, LOOKUP_ROWS, "key string, seen timestamp, value int"
    )
    tolerance = timedelta(minutes=5)
    sign = 1 if forward else -1

    def find_nearest_value(key, probe_ts):
        gaps = [
            (sign * (lookup_ts - probe_ts), value)
            for k, lookup_ts, value in LOOKUP_ROWS
            if k == key
        ]
        return min(
            (gap for gap in gaps if timedelta(0) <= gap[0] <= tolerance),
            default=(0, None),
        )[1]

    result_df = as_of_join(
        probe_df, lookup_df, ["key"], "asked", "seen", tolerance, forward
    )
    assert Counter(collect_sorted_rows(result_df.drop("seen"))) == Counter(
        (*row, find_nearest_value(*row)) for row in PROBE_ROWS
    )


def test_sums_in_range(spark):
    probe_df = create_literal_df(spark, PROBE_ROWS, "key string, time timestamp")
    lookup_df = create_literal_df(
        spark, LOOKUP_ROWS, "key string, time timestamp, value int"
    )
    before = timedelta(minutes=9)
    after = timedelta(minutes=1)
    result_df = with_sums_in_range(
        probe_df, lookup_df, ["key"], "time", before, after, total="value"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (
            key,
            time,
            sum(
                v
                for k, t, v in LOOKUP_ROWS
                if k == key and time - before <= t <= time + after
            ),
        )
        for key, time in PROBE_ROWS
    )
