"""Export jobs that write the landed events in parsed, wide and time-ordered form."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ordered import with_global_row_number
from footfall.operators.payloads import discover_columns, widen_events
from footfall.operators.web import PARSED_MEMBERS, member_column
from footfall.schemas import EVENT_COLUMNS, TAGS
from footfall.scratch import resolve_storage_root
from footfall.session import create_literal_df
from footfall.sources.inputs import read_events, read_web
from footfall.sources.landing import Landing

# Spark pads part-file numbers to five digits, so names only sort correctly in blocks of this size.
_FILES_PER_FOLDER = 100_000


def enrich_web_events(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date | None = None
) -> DataFrame:
    """Write parsed web batches, with metadata fields and campaign tags as columns.

    Overwrites the batch for `day`, or for every day with web events if `day` is omitted. Returns
    the parsed fields of each written row.
    """
    web = read_web(spark, data_dir)
    table = Landing.create(spark, root).parsed_web
    days = table.days_of(web) if day is None else [day]
    table.replace_days(web, days)
    return table.read(days).select(
        "id", "created_at", "user_id", *map(member_column, PARSED_MEMBERS), *TAGS
    )


def widen_web_events(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    columns_per_table: int = 2000,
) -> DataFrame:
    """Write web events with one column per discovered JSON field and tag; return a column report.

    The Parquet writer buffers every column, so very wide schemas are split across
    `wide_web_events`, `wide_web_events_2`, etc. Each has all rows and the twelve event columns.
    """
    web = read_web(spark, data_dir)
    path = f"{resolve_storage_root(spark, root)}/wide_web_events"
    column_groups = list(batched(discover_columns(web), columns_per_table)) or [()]
    report = []
    for table_no, columns in enumerate(column_groups, start=1):
        wide = widen_events(web, columns)
        table_path = path if table_no == 1 else f"{path}_{table_no}"
        wide.write.mode("overwrite").parquet(table_path)
        aliases = [f"_{n}" for n in range(len(columns))]
        written = (
            spark.read.schema(wide.schema)
            .parquet(table_path)
            .toDF(*EVENT_COLUMNS, *aliases)
        )
        row_count, *non_null_counts = written.selectExpr(
            *map("count({})".format, ["*", *aliases])
        ).first()
        report += [
            (*column, count, row_count)
            for column, count in zip(columns, non_null_counts, strict=True)
        ]
    return create_literal_df(
        spark,
        report,
        "origin string, source_key string, column_name string, filled_count long, row_count long",
    )


def time_ordered_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export both feeds as a single time-ordered log with consecutive row numbers for replay.

    Each sorted range partition is written as one file in a numbered directory, so reading the
    files in path order yields rows in `position` order.
    """
    path = f"{resolve_storage_root(spark, root)}/event_log"
    events = read_events(spark, data_dir).select("feed", *EVENT_COLUMNS)
    event_log = with_global_row_number(events, ["created_at", "id", "feed"]).select(
        "position", *events.columns
    )
    volume = F.expr(
        f"format_string('%05d', spark_partition_id() div {_FILES_PER_FOLDER})"
    )
    output = event_log.withColumn("volume", volume).sortWithinPartitions(
        "volume", "position"
    )
    output.write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy(
        "volume"
    ).parquet(path)
    written = spark.read.schema(output.schema).parquet(path)
    return written.select("position", "created_at", "id", "feed")
