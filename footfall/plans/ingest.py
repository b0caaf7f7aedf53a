"""Ingest fetched API pages into landing batches."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import slug
from footfall.functions.times import utc_date
from footfall.operators.pages import (
    parse_paginated_records,
    select_pages,
    resolve_pagination,
    with_completeness,
)
from footfall.operators.quality import build_fetched_batch_report, get_rejected_days
from footfall.operators.records import convert_records, with_event_fields
from footfall.schemas import API_FEEDS, EVENT_COLUMNS, FEED_PAGE_SCHEMA
from footfall.scratch import materialize, temporary_scratch
from footfall.session import run_concurrently
from footfall.sources.api import FeedApi, fetch_pages
from footfall.sources.inputs import read_pages
from footfall.sources.landing import (
    FEED_PARTITION_COLUMN,
    Landing,
    feed_partition_value,
)
from footfall.sources.tables import DayTable

log = logging.getLogger(__name__)

# Takes a session and a location, and returns a DataFrame with the feed_pages schema.
PageSupplier = Callable[[SparkSession, str], DataFrame]


def list_fetch_days(pages: DataFrame) -> list[date]:
    """Return the distinct fetch days in ascending order."""
    return sorted(
        row.fetch_day for row in pages.select("fetch_day").distinct().collect()
    )


def land_pages(
    pages: DataFrame,
    landing: Landing,
    days: Collection[date],
    feeds: Collection[str] | None = None,
    allow_empty: bool = False,
    fail_on_rejects: bool = False,
) -> dict[date, str]:
    """Overwrite the batches, rejected records and check results for the given days and feeds.

    Returns the days from `get_rejected_days`, which must not be loaded. Their batches are still
    landed for inspection. With `fail_on_rejects`, a single rejected record rejects its whole day.
    """
    pages = select_pages(pages, feeds, days)
    with temporary_scratch(landing.spark):
        resolved_pages, records = parse_paginated_records(pages, convert_records)
        outputs = {
            landing.batches: records.filter("reason IS NULL"),
            landing.rejects: records.filter("reason IS NOT NULL"),
            landing.checks: build_fetched_batch_report(
                pages, resolved_pages, records, days
            ),
        }
        run_concurrently(
            landing.spark,
            *(
                partial(_replace, table, rows, days, feeds)
                for table, rows in outputs.items()
            ),
        )
    rejected_days = get_rejected_days(landing.checks.read(days), allow_empty)
    if fail_on_rejects:
        for day, count in (
            landing.rejects.read(days).groupBy("fetch_day").count().collect()
        ):
            rejected_days.setdefault(day, f"{count} rejected record(s)")
    for day, reason in rejected_days.items():
        log.warning("The batches of %s are incomplete: %s", day, reason)
    return rejected_days


def _replace(
    table: DayTable,
    rows: DataFrame,
    days: Collection[date],
    feeds: Collection[str] | None,
) -> None:
    output = rows.withColumn(FEED_PARTITION_COLUMN, slug("feed"))
    if feeds is None:
        table.replace_days(output, days)
    else:
        table.replace_splits(
            output, days, [feed_partition_value(feed) for feed in feeds]
        )


def batch_name() -> Column:
    """Return the name of the batch an event belongs to, such as `20210612/web_events`."""
    day = F.date_format(utc_date(), "yyyyMMdd")
    return F.concat(day, F.lit("/"), F.coalesce(FEED_PARTITION_COLUMN, F.lit("")))


def landed_rows(landing: Landing, days: Collection[date]) -> DataFrame:
    """Return the landed events for the given days, each labelled with its `batch`."""
    return landing.batches.read(days).select(
        batch_name().alias("batch"), *EVENT_COLUMNS
    )


def extract_feeds(
    api: FeedApi, sources: DataFrame, landing: Landing, days: Collection[date]
) -> dict[date, str]:
    """Fetch and land both feeds of every source for the given days; see `land_pages`.

    Raw responses are persisted by day. Downstream steps read those to avoid calling the API again.
    """
    feeds = list(API_FEEDS.values())
    responses = DayTable(
        landing.spark, f"{landing.root}/landing/pages", FEED_PAGE_SCHEMA, "fetch_day"
    )
    responses.create()
    with temporary_scratch(landing.spark):
        responses.replace_days(
            materialize(fetch_pages(api, sources, feeds, days)), days
        )
    return land_pages(responses.read(days), landing, days, feeds)


def paged_scan(
    spark: SparkSession,
    data_dir: str,
    feeds: Collection[str] | None = None,
    days: Collection[date] | None = None,
    supplier: PageSupplier = read_pages,
) -> DataFrame:
    """List each cursor chain's pages in order, excluding failed, duplicate and orphaned ones."""
    return with_completeness(
        resolve_pagination(select_pages(supplier(spark, data_dir), feeds, days))
    )


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    feeds: Collection[str] | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Land fetched pages as one typed batch per day and feed, and return the landed rows."""
    pages = read_pages(spark, data_dir)
    landing = Landing.create(spark, root)
    days = list_fetch_days(pages) if days is None else days
    land_pages(pages, landing, days, feeds)
    return landed_rows(landing, days)


def ingest_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid records, and return the source position and rejection reason of each.

    The quarantine table also stores the raw record.
    """
    pages = read_pages(spark, data_dir)
    landing = Landing.create(spark, root)
    days = list_fetch_days(pages)
    with temporary_scratch(spark):
        _, records = parse_paginated_records(pages, convert_records)
        _replace(
            landing.rejects, records.filter("reason IS NOT NULL"), days, feeds=None
        )
    return landing.rejects.read(days).drop("record", "recovered", FEED_PARTITION_COLUMN)


def check_fetched_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fetched feed and day has records, required fields and complete pagination.

    The checks run on raw records, because landing fills in missing columns.
    Use `validate_fetched_day` to enforce the report.
    """
    pages = read_pages(spark, data_dir)
    resolved_pages, records = parse_paginated_records(
        pages, lambda df: with_event_fields(df, ()).drop("record")
    )
    return build_fetched_batch_report(
        pages, resolved_pages, records, list_fetch_days(pages)
    )
