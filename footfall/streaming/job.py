"""Base classes for streaming jobs: start, resume, replay and merge into a table.

No job uses a watermark, because late events must never be dropped. State that grows with the number
of users or events is therefore kept in the output table rather than the state store.
"""

import json
import logging
import re
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.scratch import materialize, resolve_storage_root, temporary_scratch
from footfall.session import BATCH_BYTES
from footfall.sources.files import HadoopFileSystem
from footfall.sources.inputs import INPUT_SCHEMAS, input_path
from footfall.sources.tables import DayTable, Table

log = logging.getLogger(__name__)

BOTH_FEEDS = ("web_events", "app_events")


def read_input_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a single file, or a directory recursively, using the input's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    # Spark can only stream a single file if its path is a glob pattern.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark)).parquet(
        glob_pattern
    )


class StreamJob(ABC):
    """A job that reads one stream per name in `inputs` and checkpoints under `root`.

    Its table and checkpoint are stored in the highest-numbered directory under `live/NAME`.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._home = f"{resolve_storage_root(spark, root)}/live/{self.name}"
        self._files = HadoopFileSystem(spark, self._home)
        build_dirs = filter(str.isdigit, self._files.names_in(self._home))
        self._build = max(map(int, build_dirs), default=1)

    @property
    def folder(self) -> str:
        return f"{self._home}/{self._build}"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, including the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        `every` is the trigger interval, such as "5 minutes". If it is omitted, the job processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def replay(self, data_dir: str) -> DataFrame:
        """Process any new files in `data_dir` and return the job's output.

        Inputs are streamed in place, and new data arrives as new files in their directories. If a
        single-file input is replaced, its new rows cannot be identified, so the job reprocesses
        everything into a new directory and leaves the old table in place.
        """
        paths = {name: input_path(data_dir, name) for name in self.inputs}
        source_fs = HadoopFileSystem(self.spark, data_dir)
        versions = json.dumps(
            [source_fs.version_of_file(path) for path in paths.values()]
        )
        if self._input_versions() not in (None, versions):
            self._build += 1
            log.warning("An input file was replaced; starting again in %s", self.folder)
        if self._input_versions() is None:
            self._files.create_text(f"{self.folder}/inputs.json", versions)
        streams = (
            read_input_stream(self.spark, path, name) for name, path in paths.items()
        )
        self.start(*streams).awaitTermination()
        return self.read()

    def _input_versions(self) -> str | None:
        path = f"{self.folder}/inputs.json"
        return self._files.read_text(path) if self._files.exists(path) else None


class MergingJob(StreamJob):
    """A job that merges each micro-batch into a table, rewriting only the affected partitions.

    A batch that Spark retries after a failure is applied exactly once: the table completes any
    partially committed batch on startup and tracks which batches have been applied.
    """

    columns: str
    key: tuple[str, ...]
    dated_by: str
    layout: type[Table] = DayTable

    @property
    def table(self) -> Table:
        return self.layout(
            self.spark, f"{self.folder}/table", self._schema, self.dated_by
        )

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are merged into the table."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data `merge` needs. The result is materialized once."""
        return batch_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        """Merge a reduced micro-batch into the table and commit it as `change_id`."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        self.table.create()
        return self.transform(*streams).writeStream.foreachBatch(self._take_batch)

    def read(self) -> DataFrame:
        return self.table.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        if not self.table.has_applied(change_id):
            with temporary_scratch(self.spark):
                self.merge(materialize(self.reduce(batch_df), self.spark), change_id)


class CountingJob(MergingJob):
    """A job that aggregates each micro-batch to per-key counts and adds them to stored totals."""

    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        table = self.table
        days = table.days_of(batch_df)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in table.schema.names
            if name not in self.key
        )
        totals = (
            batch_df.unionByName(table.read(days)).groupBy(*self.key).agg(*sum_exprs)
        )
        table.rewrite(totals, days, change=change_id)
