"""Table read and write patterns used by the jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import from_feed
from footfall.functions.times import utc_date
from footfall.operators.attribution import first_touches
from footfall.operators.events import count_by_day, split_valid_events
from footfall.operators.groups import union_all
from footfall.operators.web import find_tagged_visits
from footfall.plans.loads import load_events, rebuild_sequence
from footfall.schedule import FIRST_LANDED_DAY, LAST_LANDED_DAY, RELOAD_DAY, day_range
from footfall.schemas import API_FEEDS, APP, WEB
from footfall.sources.inputs import read_events, read_input, read_web
from footfall.sources.landing import (
    FEED_PARTITION_COLUMN,
    Landing,
    feed_partition_value,
)
from footfall.sources.tables import DayTable
from footfall.sources.warehouse import Warehouse


def _write_landing_batches(
    spark: SparkSession, data_dir: str, root: str | None, day: date | None = None
) -> DayTable:
    batches = Landing.create(spark, root).batches
    web, app = (feed_partition_value(API_FEEDS[feed]) for feed in (WEB, APP))
    events = read_events(spark, data_dir)
    output_df = events.withColumn(
        FEED_PARTITION_COLUMN, F.when(from_feed(WEB), web).otherwise(app)
    )
    batches.replace_days(output_df, [day] if day else batches.days_of(events))
    return batches


def land_parquet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land both feeds, partitioned by day and feed, and return the row count of each batch."""
    landed_events = _write_landing_batches(spark, data_dir, root).read()
    batches = landed_events.groupBy(utc_date().alias("date"), FEED_PARTITION_COLUMN)
    return batches.agg(F.count("*").alias("row_count"))


def scan_day(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date = RELOAD_DAY
) -> DataFrame:
    """Land one day of both feeds and read it back, leaving other partitions untouched."""
    return _write_landing_batches(spark, data_dir, root, day).read([day])


def create_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Set up a warehouse from the stored tables, and count their rows through the catalog."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir)
    database = warehouse.register(database)
    return union_all(
        *(
            spark.table(f"`{database}`.{table.name}").selectExpr(
                f"'{table.name}' AS table_name", "count(*) AS row_count"
            )
            for table in warehouse.tables
        )
    )


def bulk_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append all landed batches to the event table and return its daily counts.

    Unlike `replace_day`, this is not idempotent: nothing is deleted, so a rerun adds duplicates.
    """
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.event)
    valid_events, quarantined_events = split_valid_events(read_events(spark, data_dir))
    warehouse.set_aside_by("bulk_load").overwrite(quarantined_events)
    warehouse.event.append(valid_events)
    return count_by_day(warehouse.event.read())


def replace_day(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Overwrite a date range in the event table and return the table's daily counts."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.event)
    load_events(warehouse, read_events(spark, data_dir), day_range(first_day, last_day))
    return count_by_day(warehouse.event.read())


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the whole event_sequence table from the stored event table."""
    warehouse = Warehouse.create(spark, root)
    rebuild_sequence(warehouse, read_input(spark, data_dir, "stored_events"))
    return warehouse.event_sequence.read()


def scan_history(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date = RELOAD_DAY
) -> DataFrame:
    """Return the users attributed before `day`, whom a run for that day would skip."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.attribution)
    return warehouse.attribution.read_before(day).select("user_id").distinct()


def append_by_name(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tags: Sequence[str] = ("utm_source", "utm_medium", "utm_campaign"),
) -> DataFrame:
    """Append new users to the attribution table, populating `tags` and leaving other tags null."""
    warehouse = Warehouse.create(spark, root)
    table = warehouse.attribution
    warehouse.import_stored(data_dir, table)
    visits = find_tagged_visits(read_web(spark, data_dir), tags=warehouse.tags)
    touches = first_touches(visits, warehouse.tags)
    new_touches = touches.join(
        table.read().select("user_id").distinct(), "user_id", "left_anti"
    )
    table.append(new_touches.select(*tags, "visited_at", "user_id"))
    return table.read()
