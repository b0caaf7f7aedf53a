"""Steps that transform fetched pages into landed batches.

Unless noted otherwise, each step processes all usable pages, even those outside a pagination chain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import slug
from footfall.functions.json_text import compact
from footfall.functions.times import parse_instant
from footfall.operators.pages import explode_page_records
from footfall.operators.records import explode_record_fields, with_event_fields
from footfall.plans.ingest import list_fetch_days, land_pages
from footfall.schemas import (
    API_FEEDS,
    APP,
    EVENT_COLUMNS,
    JSON_COLUMNS,
    REQUIRED_FIELDS,
)
from footfall.session import create_literal_df
from footfall.sources.inputs import read_pages
from footfall.sources.landing import FEED_PARTITION_COLUMN, Landing

RECORD_POSITION_COLUMNS = ["page_id", "record_no"]


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the fetched records into one row per raw field."""
    return explode_record_fields(explode_page_records(read_pages(spark, data_dir)))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw field name to its lowercase column name and count its occurrences."""
    return (
        unnest_records(spark, data_dir)
        .groupBy("feed", "name")
        .count()
        .selectExpr(
            "feed", "name", "lower(name) AS column_name", "count AS occurrences"
        )
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each record to the twelve event columns, leaving values as strings."""
    records = with_event_fields(explode_page_records(read_pages(spark, data_dir)))
    return records.select(*RECORD_POSITION_COLUMNS, *EVENT_COLUMNS)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and parsed timestamp; unparseable values become null."""
    return conform_schema(spark, data_dir).select(
        *RECORD_POSITION_COLUMNS,
        F.col("created_at").alias("created_at_text"),
        parse_instant("created_at").alias("created_at"),
    )


def normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and minify each record's JSON values; malformed values become null."""
    return (
        conform_schema(spark, data_dir)
        .unpivot(
            RECORD_POSITION_COLUMNS, list(JSON_COLUMNS.values()), "column_name", "text"
        )
        .filter("text IS NOT NULL")
        .select(
            *RECORD_POSITION_COLUMNS, "column_name", compact("text").alias("json_value")
        )
    )


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, day label and feed partition value for each batch of pages."""
    return (
        read_pages(spark, data_dir)
        .groupBy("feed", "fetch_day")
        .agg(
            F.date_add("fetch_day", 1).alias("next_day"),
            F.date_format("fetch_day", "yyyyMMdd").alias("day_label"),
            slug("feed").alias(FEED_PARTITION_COLUMN),
            F.count("*").alias("pages"),
        )
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each required column is present in at least one record per feed and day.

    An empty batch fails for every column. The app feed also requires `event_type`.
    """
    pages = read_pages(spark, data_dir)
    join_keys = ["feed", "fetch_day", "column_name"]
    required = [
        (feed, name) for feed, names in REQUIRED_FIELDS.items() for name in names
    ]
    required.append((API_FEEDS[APP], "event_type"))
    expected = create_literal_df(
        spark,
        [
            (feed, day, name)
            for day in list_fetch_days(pages)
            for feed, name in required
        ],
        "feed string, fetch_day date, column_name string",
    )
    counts = (
        with_event_fields(explode_page_records(pages), ())
        .groupBy("feed", "fetch_day")
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(F.array_contains("sent", name)).alias(name)
                for name in EVENT_COLUMNS
            ),
        )
        .unpivot(
            ["feed", "fetch_day", "record_count"], None, "column_name", "sent_count"
        )
    )
    return (
        expected.join(counts, join_keys, "left")
        .fillna(0)
        .selectExpr("*", "sent_count > 0 AS passed")
    )


def ingest_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land pages in a pagination chain and count scanned, landed and rejected records per batch."""
    pages = read_pages(spark, data_dir)
    landing = Landing.create(spark, root)
    land_pages(pages, landing, list_fetch_days(pages))
    batch_keys = ["feed", "fetch_day"]
    reject_counts = (
        landing.rejects.read().groupBy(*batch_keys).agg(F.count("*").alias("rejected"))
    )
    return (
        landing.checks.read()
        .join(reject_counts, batch_keys, "left")
        .fillna(0, "rejected")
        .withColumn("landed", F.expr("record_count - rejected"))
        .select(*batch_keys, "record_count", "landed", "rejected", "passed")
    )
