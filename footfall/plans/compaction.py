"""Compact the small files left by appends into a few time-ordered files per day partition."""

from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.operators.ordered import with_running_sums
from footfall.operators.skew import lookup, estimate_partition_count
from footfall.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from footfall.scratch import materialize, resolve_storage_root
from footfall.session import create_literal_df
from footfall.sources.inputs import read_events
from footfall.sources.tables import DayTable, PartitionValues

# Spark pads task numbers to five digits, so with too many tasks file names would sort out of order.
_ORDERED_TASKS = 50_000


class CompactTable(DayTable):
    """Event table that writes each day as the fewest possible files, named in time order."""

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int):
        super().__init__(spark, path, EVENT_SCHEMA, "created_at")
        self.rows_per_file = rows_per_file

    def compact(self) -> list[date]:
        """Rewrite the day partitions that need compaction and return their dates."""
        self.create()
        if days := self._untidy_days():
            self.rewrite(self.read(days), days)
        return days

    def read_with_files(self) -> DataFrame:
        """Read all rows with their partition (`day`), file name (`file`) and row index (`row`)."""
        df = self.spark.read.schema(f"{EVENT_SCHEMA.toDDL()}, day date").parquet(
            self.path
        )
        return df.selectExpr(
            "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
        )

    def _untidy_days(self) -> list[date]:
        """Find days to compact, checking per-file row counts and time ranges before row order."""
        df = self.read_with_files()
        file_checks = (
            df.groupBy("day", "file")
            .agg(F.count("*").alias("size"), F.min("created_at"), F.max("created_at"))
            .toDF("day", "file", "size", "first", "last")
            .selectExpr(
                "*",
                "first < lag(last) OVER (PARTITION BY day ORDER BY file) AS overlaps",
            )
            .groupBy("day")
            .agg(F.expr(f"""count_if(overlaps OR size > {self.rows_per_file}) = 0
                           AND count(*) = ceil(sum(size) / {self.rows_per_file})"""))
            .collect()
        )
        is_out_of_order = (
            "created_at < lag(created_at) OVER (PARTITION BY day, file ORDER BY row)"
        )
        candidates_df = df.filter(
            F.col("day").isin([day for day, is_ok in file_checks if is_ok])
        )
        unsorted_df = candidates_df.withColumn(
            "steps_back", F.expr(is_out_of_order)
        ).filter("steps_back")
        return sorted(
            [day for day, is_ok in file_checks if not is_ok] + self.days_of(unsorted_df)
        )

    def _writer(
        self, df: DataFrame, partitions: PartitionValues | None = None
    ) -> DataFrameWriter:
        return (
            super()
            ._writer(df, partitions)
            .option("maxRecordsPerFile", self.rows_per_file)
        )

    def _lay_out(self, df: DataFrame, partitions: PartitionValues | None) -> DataFrame:
        """Partition each day's rows in time order across consecutive tasks that fill whole files."""
        row_counts = dict(df.groupBy("day").count().collect())
        files_per_task = 1 + sum(row_counts.values()) // (
            self.rows_per_file * _ORDERED_TASKS
        )
        rows_per_task = files_per_task * self.rows_per_file
        *task_offsets, num_tasks = accumulate(
            (ceil(count / rows_per_task) for count in row_counts.values()), initial=0
        )
        offsets_df = create_literal_df(
            self.spark, zip(row_counts, task_offsets), "day date, first_task int"
        )
        counter_df = df.withColumn("one", F.lit(1))
        return (
            with_running_sums(counter_df, ["day"], ["created_at", "id"], place="one")
            .join(F.broadcast(offsets_df), "day")
            .repartitionById(
                max(num_tasks, 1),
                F.expr(f"int(first_task + (place - 1) div {rows_per_task})"),
            )
            .select(*df.columns)
            .sortWithinPartitions("day", "created_at")
        )


def compact_events(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Compact every day partition of the event table and return its rows with their file numbers.

    If the root has no event table, it is first seeded with all events, written as daily appends.
    """
    table = CompactTable(
        spark, f"{resolve_storage_root(spark, root)}/event", rows_per_file
    )
    table.create()
    if table.is_unwritten():
        _append_by_arrival(read_events(spark, data_dir), table.path)
    table.compact()

    df = table.read_with_files()
    file_no = F.row_number().over(Window.partitionBy("day").orderBy("file"))
    files_df = materialize(
        df.select("day", "file").distinct().withColumn("file_no", file_no)
    )
    return lookup(df, files_df, ["day", "file"]).selectExpr(
        "day AS date", "file_no", *EVENT_COLUMNS
    )


def _append_by_arrival(events: DataFrame, path: str) -> None:
    """Write all daily appends in one job, using separate tasks for each feed and arrival day."""
    dated_df = events.withColumns(
        {"day": utc_date(), "arrival": utc_date("received_at")}
    )
    batches = sorted(dated_df.select("feed", "arrival").distinct().collect())
    if not batches:
        return
    tasks_per_batch = ceil(estimate_partition_count(events) / len(batches))
    task_offsets = [
        (*batch, index * tasks_per_batch) for index, batch in enumerate(batches)
    ]
    offsets_df = create_literal_df(
        dated_df.sparkSession, task_offsets, "feed string, arrival date, first int"
    )
    partition_id = F.expr(f"first + pmod(hash(id), {tasks_per_batch})")
    output_df = dated_df.join(F.broadcast(offsets_df), ["feed", "arrival"])
    output_df = output_df.repartitionById(
        tasks_per_batch * len(batches), partition_id
    ).select(*EVENT_COLUMNS, "day")
    output_df.write.mode("append").partitionBy("day").parquet(path)
