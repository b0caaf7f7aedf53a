"""Mitigate data skew with hot key detection, salting and repartitioning.

A shared account or an office IP address can make up a third of a clickstream. Aggregations handle
this through partial aggregation before the shuffle, but a join or window sends all rows of a key
to one task. These functions only affect how rows are partitioned, never the query results.
"""

from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import HOT_KEY_ROWS, get_parallelism

# Expected number of sampled rows for a key at the minimum hot key size.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salt buckets are hashed to tasks, so several small buckets per task balance better than one.
_SALT_BUCKETS_PER_TASK = 4
# Target input size per shuffle partition, measured as stored in Parquet.
_BYTES_PER_PARTITION = 16 << 20
# Inputs up to this size may have only one or two Parquet row groups, limiting read parallelism.
_SMALL_BYTES = 256 << 20
# Below this size, the overhead of an extra stage outweighs the gain in parallelism.
_TINY_BYTES = 1 << 20


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Sample `rows` to find keys that exceed the average row count per task.

    Returns {key hash: salt bucket count}. The result is bounded, since fewer keys than tasks can
    exceed the average. Uses row counts, not sizes: millions of duplicates compress to few bytes.
    """
    spark = rows.sparkSession
    num_tasks = get_parallelism(spark)
    min_rows = HOT_KEY_ROWS.of(spark)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_keys_df = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(sample_fraction, seed=0)
        .rollup("key")
        .count()
        .filter(f"count >= {min_rows * sample_fraction}")
        .orderBy(F.desc("count"))
        .limit(num_tasks + 1)
    )
    counts = dict(top_keys_df.collect())
    avg_rows_per_task = counts.pop(None, 0) / num_tasks
    return {
        key: ceil(_SALT_BUCKETS_PER_TASK * count / avg_rows_per_task)
        for key, count in counts.items()
        if count > avg_rows_per_task
    }


def is_hot_key(keys: Sequence[str], hot_keys: Collection[int]) -> Column:
    return F.xxhash64(*keys).isin(*hot_keys)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key.

    A table within the session's broadcast threshold is left for Spark to broadcast. Otherwise, hot
    keys are salted and only their `table` rows are replicated.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    hot_keys = {} if fits_broadcast(table) else detect_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(table, list(keys), how)
    salted_df = with_salt(rows, keys, hot_keys)
    replicated_df = replicate_for_salts(table, keys, hot_keys)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    bucket_counts = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})"
    )
    return F.coalesce(F.try_element_at(bucket_counts, F.xxhash64(*keys)), F.lit(1))


def with_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add a `_salt` column: one of the key's salt buckets for hot keys, and zero otherwise.

    The hash includes the input partition ID so that exact duplicates are also distributed. Unlike
    a random salt, it is deterministic across task retries.
    """
    row_hash = F.hash(*rows.columns, F.spark_partition_id())
    return rows.withColumn(
        "_salt", F.pmod(row_hash, _salt_bucket_count(keys, hot_keys))
    )


def replicate_for_salts(
    table: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Replicate each row once per `_salt` value that `with_salt` can assign to its key."""
    return table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), _salt_bucket_count(keys, hot_keys) - 1))
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are under `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate an explicit partition count for `rows`, with at least one partition per core.

    Without an explicit count, Spark coalesces partitions by compressed size, and duplicate rows
    compress so well that they would end up in a single task again.
    """
    spark = rows.sparkSession
    size_based_count = min(
        _estimate_size_bytes(rows) // _BYTES_PER_PARTITION, get_parallelism(spark)
    )
    return max(size_based_count, spark.sparkContext.defaultParallelism)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input before costly per-row work. Large inputs are already parallel."""
    if rows.isStreaming or not _TINY_BYTES < _estimate_size_bytes(rows) < _SMALL_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def cluster_for_write(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition so that each is written as a few well-sized files.

    Rebalancing splits a skewed partition across tasks. It would also coalesce a small table into
    one task that writes partitions sequentially, so small tables are hash-partitioned across cores.
    """
    if _estimate_size_bytes(rows) < _TINY_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)
