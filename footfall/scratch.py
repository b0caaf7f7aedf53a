"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import ScratchDirectory

log = logging.getLogger(__name__)

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_temp_dirs: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "temporary", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    It may be unset only in local mode, which falls back to a temp directory deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder shared by the cluster"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="footfall-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/footfall/{prefix}-{uuid4().hex}"


def resolve_storage_root(spark: SparkSession, root: str | None) -> str:
    """Return the job's storage root: `root` if given, else a new scratch path for a trial run."""
    if not root:
        root = new_scratch_path(spark, "run")
        log.info("No storage root was given, so this trial run writes to %s", root)
    return root.rstrip("/")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back with `spark`, which defaults to `df`'s session.

    This enables column pruning and gives the planner accurate size statistics. The files are deleted
    when the enclosing `temporary_scratch` block exits, or on application exit if there is none.
    """
    spark = spark or df.sparkSession
    scratch_dir = ScratchDirectory(spark, f"{get_shared_dir(spark)}/footfall/steps")
    if (tracked_dirs := _temp_dirs.get()) is not None:
        tracked_dirs.append(scratch_dir)
    df.write.option(_WRITE_SUCCESS_MARKER, False).parquet(scratch_dir.path)
    if tracked_dirs is None:
        scratch_dir.discard_on_exit()
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint, preserving partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories created by `materialize` inside the block."""
    tracked_dirs: list[ScratchDirectory] = []
    token = _temp_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _temp_dirs.reset(token)
        for scratch_dir in tracked_dirs:
            scratch_dir.discard()
