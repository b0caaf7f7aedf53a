"""Spark session setup: recommended settings, tuning thresholds and helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings do not affect results; the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


@dataclass(frozen=True)
class StrategyThreshold:
    """A size threshold at which an operator switches strategy without changing its result."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Minimum row count at which a hot key is worth splitting across tasks.
HOT_KEY_ROWS = StrategyThreshold("spark.footfall.hotKeyRows", 10_000)
# Maximum number of cursors that one task traverses in memory.
CHAIN_LINKS_PER_TASK = StrategyThreshold("spark.footfall.chainLinksPerTask", 100_000)
# Maximum input bytes per streaming micro-batch, unless a single file is larger.
BATCH_BYTES = StrategyThreshold("spark.footfall.batchBytes", 64 << 30)
# Maximum number of edges in a contracted graph that one task labels in memory.
EDGES_PER_TASK = StrategyThreshold("spark.footfall.edgesPerTask", 100_000)
# Maximum number of states in the dense core of a Markov chain.
DENSE_STATES = StrategyThreshold("spark.footfall.denseStates", 1_000)
# Maximum sequence length collected into one row without first pruning it to the steps that
# determine the result.
ITEMS_PER_ROW = StrategyThreshold("spark.footfall.itemsPerRow", 1_000)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("footfall")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the tasks per stage: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all and return the results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
