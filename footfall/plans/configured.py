"""Ingest arbitrary feeds using caller-supplied settings."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from footfall.functions.times import utc_date
from footfall.operators.groups import union_all
from footfall.operators.pages import parse_paginated_records, select_pages
from footfall.operators.quality import build_fetched_batch_report
from footfall.operators.records import PAYLOAD_COLUMNS, convert_records
from footfall.plans.ingest import list_fetch_days
from footfall.schemas import API_FEEDS, APP, EVENT_COLUMNS, FEED_COLUMNS, WEB
from footfall.scratch import resolve_storage_root, temporary_scratch
from footfall.session import create_literal_df, run_concurrently
from footfall.sources.inputs import read_pages
from footfall.sources.landing import REJECTED_RECORD_SCHEMA, feed_partition_value
from footfall.sources.tables import DayTable

log = logging.getLogger(__name__)

_RESERVED_COLUMNS = frozenset(
    """created_at_text cursor day feed fetch_day next_cursor page_id reason record record_count
    record_no sent source_id stopped_by""".split()
)


@dataclass(frozen=True)
class FeedSettings:
    """Ingestion settings for one feed. All names are lowercase.

    The selected `columns` are strings, except `created_at`; those in `json_columns` must be valid
    JSON. Each `required` field must appear in at least one record per batch. If `strict` is set,
    a single rejected record fails the whole batch.
    """

    columns: Sequence[str] = EVENT_COLUMNS
    json_columns: Sequence[str] = PAYLOAD_COLUMNS
    required: Sequence[str] = ("id", "created_at")
    strict: bool = False

    def __post_init__(self) -> None:
        if missing := {"created_at", *self.json_columns}.difference(self.columns):
            raise ValueError(
                f"the kept columns must include {', '.join(sorted(missing))}"
            )
        if reserved := _RESERVED_COLUMNS.intersection(self.columns):
            raise ValueError(
                f"landing needs these names for itself: {', '.join(sorted(reserved))}"
            )


_SHOP_COLUMNS = tuple(
    "id created_at user_id event_type event_properties metadata notes synced coupon".split()
)
SHOP_FEEDS = {
    API_FEEDS[APP]: FeedSettings(
        _SHOP_COLUMNS,
        ["event_properties"],
        [*FEED_COLUMNS[APP], "event_type"],
        strict=True,
    ),
    API_FEEDS[WEB]: FeedSettings(
        _SHOP_COLUMNS, ["event_properties"], FEED_COLUMNS[WEB]
    ),
}


class ConfiguredFeed:
    """A feed's day-partitioned `batches` and `rejects` tables, stored under `landing/feeds`."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, settings: FeedSettings
    ):
        self.name, self.settings = name, settings
        feed_dir = f"{root}/landing/feeds/{feed_partition_value(name)}"
        fields = [
            StructField(
                column, TimestampType() if column == "created_at" else StringType()
            )
            for column in settings.columns
        ]
        rejects_schema = StructType.fromDDL(REJECTED_RECORD_SCHEMA)
        self.batches = DayTable(
            spark, f"{feed_dir}/batches", StructType(fields), "created_at"
        )
        self.rejects = DayTable(
            spark, f"{feed_dir}/rejects", rejects_schema, "fetch_day", is_thin=True
        )

    def land(self, pages: DataFrame, days: Collection[date]) -> dict[date, str]:
        """Overwrite the batches for `days` and return the failure reason for each failed day.

        The reason is `check` or `rejects`. A failed batch keeps its previously landed data, if any.
        """
        spark = pages.sparkSession
        settings = self.settings
        pages = select_pages(pages, [self.name], days)
        with temporary_scratch(spark):
            resolved_pages, records = parse_paginated_records(
                pages,
                lambda df: convert_records(df, settings.columns, settings.json_columns),
            )
            required_fields = {self.name: settings.required}
            report = build_fetched_batch_report(
                pages, resolved_pages, records, days, required_fields
            )
            failed_batches, _ = run_concurrently(
                spark,
                report.filter("NOT passed").collect,
                lambda: self.rejects.replace_days(
                    records.filter("reason IS NOT NULL"), days
                ),
            )
            failures = {batch.fetch_day: "check" for batch in failed_batches}
            if settings.strict:
                days_with_rejects = self.rejects.days_of(self.rejects.read(days))
                failures = dict.fromkeys(days_with_rejects, "rejects") | failures
            self.batches.replace_days(
                records.filter("reason IS NULL"), set(days) - failures.keys()
            )
        for day, reason in sorted(failures.items()):
            log.warning("%s of %s is stopped by its %s", self.name, day, reason)
        return failures


def configured_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    feeds: Mapping[str, FeedSettings] = SHOP_FEEDS,
) -> DataFrame:
    """Ingest each feed with its settings; return the landed rows plus one row per failed batch."""
    pages, root = read_pages(spark, data_dir), resolve_storage_root(spark, root)
    days = list_fetch_days(pages)

    def ingest_feed(feed: ConfiguredFeed) -> DataFrame:
        failures = feed.land(pages, days)
        failure_rows = [(feed.name, *failure) for failure in failures.items()]
        landed_df = feed.batches.read(set(days) - failures.keys())
        return union_all(
            create_literal_df(
                spark, failure_rows, "feed string, fetch_day date, stopped_by string"
            ),
            landed_df.withColumns({"feed": F.lit(feed.name), "fetch_day": utc_date()}),
        )

    tasks = (
        partial(ingest_feed, ConfiguredFeed(spark, root, *feed))
        for feed in feeds.items()
    )
    return union_all(*run_concurrently(spark, *tasks))
