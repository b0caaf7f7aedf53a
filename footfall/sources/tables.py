"""Typed Parquet tables with idempotent writes. Each table supports one writer at a time.

Existing rows are only replaced through Spark's built-in overwrite modes.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from footfall.functions.columns import quoted
from footfall.functions.times import on_days, utc_date
from footfall.operators.events import conform_to_schema
from footfall.operators.skew import cluster_for_write, lookup
from footfall.schedule import expand_to_full_months
from footfall.session import run_concurrently
from footfall.sources.files import HadoopFileSystem, ScratchDirectory

Days = Collection[date]
# Logical partitions that select a subset of a table: days, or bucket IDs for a `BucketTable`.
PartitionValues = Days | Collection[int]

# Spark data file names contain the task number and a UUID shared by all files of one write.
_DATA_FILE_PATTERN = re.compile(r"part-\d+-(?P<write>[0-9a-f-]{36})")


class Table:
    """An unpartitioned table in a single directory. Writes resolve columns by name.

    `dated_by` is the date or timestamp column that determines a row's UTC day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = schema
        self.dated_by = dated_by
        self._files = HadoopFileSystem(spark, path)
        self._staged = f"{path}.changes/staged"
        self._applied = f"{path}.changes/applied"

    def create(self) -> None:
        """Create the table if it does not exist, and complete any interrupted `rewrite`."""
        self._files.make_folder(self.path)
        for name in self._files.names_in(self._staged):
            if self._files.exists(f"{self._staged}/{name}/change.json"):
                self._publish(f"{self._staged}/{name}")

    def is_unwritten(self) -> bool:
        return self._files.any_data_entry(self.path) is None

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given logical partitions."""
        df = self._read_folders(partitions)
        return df if partitions is None else df.filter(self._is_in(partitions))

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the sorted distinct days in `df`."""
        return sorted(day for (day,) in df.select(self._day()).distinct().collect())

    def days_touched(self, df: DataFrame, key: Sequence[str]) -> list[date]:
        """Return the days in `df` and in existing rows with matching keys.

        Only the key and date columns are scanned.
        """
        if self.dated_by in key or self.is_unwritten():
            return self.days_of(df)
        existing = self.read().select(*key, self.dated_by)
        matches = _null_safe_filter_join(
            existing, df.select(*key).distinct(), key, "left_semi"
        )
        return self.days_of(
            df.select(self.dated_by).union(matches.select(self.dated_by))
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. `df` must not read from this table."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path)

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite `days` with the matching rows of `df`, clearing days that have none."""
        self.rewrite(df, days)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        retired: DataFrame | None = None,
        change: str | None = None,
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys, and delete the `retired` rows.

        Runs a `rewrite` of the affected days. Key comparison is null-safe. The inputs are
        evaluated several times, so materialize them if they are expensive to compute.
        """
        df = conform_to_schema(df, self.schema)
        changed_rows = df if retired is None else df.unionByName(retired)
        if days := self.days_touched(changed_rows, key):
            unchanged_rows = _null_safe_filter_join(
                self.read(days), changed_rows, key, "left_anti"
            )
            self.rewrite(unchanged_rows.unionByName(df), days, change)

    def rewrite(
        self,
        df: DataFrame,
        partitions: PartitionValues | None = None,
        change: str | None = None,
    ) -> None:
        """Overwrite the table, or only `partitions`, with rows derived from its current contents.

        A failure during a direct overwrite would lose the data needed to retry, so the result is
        staged next to the table first. If this run fails to publish it, `create` does. Pass a
        `change` ID so that a later run can check `has_applied`.
        """
        df = conform_to_schema(df, self.schema)
        if partitions is not None:
            df = self._with_rest_of_folders(
                df.filter(self._is_in(partitions)), partitions
            )
        self._stage_and_publish(df, partitions, change)

    def has_applied(self, change: str) -> bool:
        return self._files.exists(f"{self._applied}/{change}")

    def leftover_copies(self) -> list["Table"]:
        """Return the staging tables left behind by interrupted runs."""
        names = self._files.names_in(self._staged)
        paths = filter(
            self._files.exists, (f"{self._staged}/{name}/rows" for name in names)
        )
        return [Table(self.spark, path, self.schema) for path in paths]

    def _stage_and_publish(
        self, df: DataFrame, partitions: PartitionValues | None, change: str | None
    ) -> None:
        staging_dir = ScratchDirectory(self.spark, self._staged)
        df.write.parquet(f"{staging_dir.path}/rows")
        partition_names = None if partitions is None else list(map(str, partitions))
        manifest = {"change": change or uuid4().hex, "parts": partition_names}
        self._files.create_text(f"{staging_dir.path}/change.json", json.dumps(manifest))
        self._publish(staging_dir.path)
        staging_dir.discard()

    def _publish(self, staging_path: str) -> None:
        change, partition_names = json.loads(
            self._files.read_text(f"{staging_path}/change.json")
        ).values()
        if self.has_applied(change):
            return
        df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        if partition_names is None:
            self.overwrite(df)
        else:
            self._swap_folders(df, list(map(self._part_named, partition_names)))
        self._files.create_text(f"{self._applied}/{change}", "")

    def _part_named(self, text: str) -> date | int:
        return date.fromisoformat(text)

    def _read_folders(self, partitions: PartitionValues | None) -> DataFrame:
        """Read all rows in the directories that contain `partitions`."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _with_rest_of_folders(
        self, df: DataFrame, partitions: PartitionValues
    ) -> DataFrame:
        """Union `df` with the existing rows outside `partitions` that share their directories."""
        return df.union(self._read_folders(partitions).filter(~self._is_in(partitions)))

    def _swap_folders(self, df: DataFrame, partitions: PartitionValues) -> None:
        """Overwrite the directories that contain `partitions`."""
        self.overwrite(df.hint("rebalance"))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write

    def _is_dated_by_instant(self) -> bool:
        return self.schema[self.dated_by].dataType != DateType()

    def _day(self) -> Column:
        return (
            utc_date(self.dated_by)
            if self._is_dated_by_instant()
            else F.col(self.dated_by)
        )

    def _is_in(self, partitions: PartitionValues) -> Column:
        if self._is_dated_by_instant():
            return on_days(self.dated_by, partitions)
        return F.col(self.dated_by).isin(list(partitions))


class PartitionedTable(Table, ABC):
    """A table partitioned by the `folder` column. File listing skips unrequested partitions.

    `split_by` adds a subpartition column. A single logical partition is written without a shuffle
    unless `is_thin` is set, which marks a table that receives only a few rows from each task.
    """

    folder: StructField

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        split_by: str | None = None,
        is_thin: bool = False,
    ):
        super().__init__(spark, path, schema, dated_by)
        self.split_by = split_by
        self.is_thin = is_thin
        self._folder_columns = (
            [self.folder.name, split_by] if split_by else [self.folder.name]
        )

    @abstractmethod
    def _folder_of_row(self) -> Column:
        """Return the expression that computes the `folder` partition column."""

    def _folder_of(self, partition: date | int) -> date | int:
        return partition

    def _stored_folders(self) -> list:
        names = (name.partition("=") for name in self._files.names_in(self.path))
        return [
            self._part_named(value)
            for column, _, value in names
            if column == self.folder.name
        ]

    def _folders(self, partitions: PartitionValues) -> list[str]:
        existing_values = set(map(self._folder_of, partitions)).intersection(
            self._stored_folders()
        )
        return [
            f"{self.path}/{self.folder.name}={value}"
            for value in sorted(existing_values)
        ]

    def _read_folders(self, partitions: PartitionValues | None) -> DataFrame:
        paths = [self.path] if partitions is None else self._folders(partitions)
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(StructType([*self.schema, self.folder]))
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.select(*map(quoted, self.schema.names))

    def _with_rest_of_folders(
        self, df: DataFrame, partitions: PartitionValues
    ) -> DataFrame:
        return df

    def _swap_folders(self, df: DataFrame, partitions: PartitionValues) -> None:
        paths = self._folders(partitions)
        if self.split_by:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self._files.names_in(parent)
            ]
        self._overwrite_folders(df, paths, partitions)

    def _overwrite_folders(
        self, df: DataFrame, paths: Iterable[str], partitions: PartitionValues
    ) -> None:
        # Dynamic partition overwrite skips partitions that receive no rows. Detect them by checking
        # whether an old file still exists after the write, which avoids recomputing `df`.
        old_files = {path: self._files.any_data_entry(path) for path in paths}
        writer = self._writer(df, partitions).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
        stale_paths = [
            path
            for path, file in old_files.items()
            if file and self._files.exists(file)
        ]
        run_concurrently(
            self.spark, *(partial(self._write_no_rows, path) for path in stale_paths)
        )

    def _writer(
        self, df: DataFrame, partitions: PartitionValues | None = None
    ) -> DataFrameWriter:
        output_df = conform_to_schema(df, self.schema).withColumn(
            self.folder.name, self._folder_of_row()
        )
        return self._lay_out(output_df, partitions).write.partitionBy(
            self._folder_columns
        )

    def _lay_out(self, df: DataFrame, partitions: PartitionValues | None) -> DataFrame:
        """Repartition `df` across write tasks when needed."""
        if self.is_thin or partitions is None or len(partitions) != 1:
            return cluster_for_write(df, self._folder_columns)
        return df

    def _write_no_rows(self, path: str) -> None:
        self._no_rows().drop(*self._folder_columns).write.mode("overwrite").parquet(
            path
        )

    def _no_rows(self) -> DataFrame:
        return conform_to_schema(self.spark.range(0).drop("id"), self.schema).limit(0)


class DayTable(PartitionedTable):
    """A table partitioned by day."""

    folder = StructField("day", DateType())

    def days(self) -> list[date]:
        """Return the days that have a partition, in sorted order."""
        return self._stored_folders()

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite `days` without staging, since a retry does not depend on existing data."""
        self._swap_folders(df.filter(self._is_in(days)), days)

    def replace_splits(
        self, df: DataFrame, days: Days, subpartitions: Collection[str]
    ) -> None:
        """Like `replace_days`, but overwrite only the given `split_by` subpartitions."""
        filtered_df = df.filter(
            self._is_in(days) & F.col(self.split_by).isin(list(subpartitions))
        )
        names = [f"{self.split_by}={value}" for value in subpartitions]
        paths = [f"{parent}/{name}" for parent in self._folders(days) for name in names]
        self._overwrite_folders(filtered_df, paths, days)

    def _folder_of_row(self) -> Column:
        return self._day()


class MonthTable(PartitionedTable):
    """A table partitioned by month, for data where daily partitions would produce small files.

    Individual days can still be replaced; the other days of the month are preserved.
    """

    folder = StructField("month", DateType())

    def days(self) -> list[date]:
        """Return all days of the months that have a partition, in sorted order."""
        return expand_to_full_months(self._stored_folders())

    def read_before(self, day: date) -> DataFrame:
        return self.read([stored_day for stored_day in self.days() if stored_day < day])

    def replace_from(self, df: DataFrame, first_day: date) -> None:
        """Overwrite all days on or after `first_day` with the matching rows of `df`."""
        days = [day for day in self.days() if day >= first_day]
        filtered_df = conform_to_schema(df, self.schema).filter(
            self._day() >= first_day
        )
        self._stage_and_publish(
            self._with_rest_of_folders(filtered_df, days), days, change=None
        )

    def _with_rest_of_folders(
        self, df: DataFrame, partitions: PartitionValues
    ) -> DataFrame:
        return Table._with_rest_of_folders(self, df, partitions)

    def _folder_of(self, partition: date) -> date:
        return partition.replace(day=1)

    def _folder_of_row(self) -> Column:
        return F.trunc(self._day(), "month")


class BucketTable(PartitionedTable):
    """A table partitioned by hash bucket of `key`, for rows that are updated by key.

    Buckets use Spark's partitioning hash, so data already shuffled by the key is written without
    another shuffle. A table must always be opened with the same number of buckets.
    """

    folder = StructField("bucket", IntegerType())

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        num_buckets: int = 16,
        is_thin: bool = False,
    ):
        super().__init__(spark, path, schema, is_thin=is_thin)
        self.key, self.buckets = key, num_buckets

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted distinct bucket IDs for the keys in `df`."""
        buckets_df = df.select(self._folder_of_row()).distinct()
        return sorted(bucket for (bucket,) in buckets_df.collect())

    def fragmented_buckets(self, max_writes: int) -> list[int]:
        """Return the buckets that contain files from more than `max_writes` writes."""

        def count_writes(bucket: int) -> int:
            names = self._files.names_in(f"{self.path}/{self.folder.name}={bucket}")
            return len(
                {
                    match["write"]
                    for match in map(_DATA_FILE_PATTERN.match, names)
                    if match
                }
            )

        return [
            bucket
            for bucket in self._stored_folders()
            if count_writes(bucket) > max_writes
        ]

    def _is_in(self, partitions: PartitionValues) -> Column:
        return self._folder_of_row().isin(list(partitions))

    def _part_named(self, text: str) -> int:
        return int(text)

    def _folder_of_row(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _lay_out(self, df: DataFrame, partitions: PartitionValues | None) -> DataFrame:
        return super()._lay_out(df, partitions) if self.is_thin or partitions else df


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti join, wrapping the join key in a struct for null-safe comparison."""
    join_key = F.struct(*key).alias("_key")
    return lookup(
        left.select("*", join_key), right.select(join_key), ["_key"], how
    ).drop("_key")
