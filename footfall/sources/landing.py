"""The landing zone under a storage root: ingested feed data, partitioned by day and feed."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.columns import NON_SLUG_CHAR_PATTERN
from footfall.operators.web import (
    PARSED_MEMBERS,
    member_column,
    filter_tagged,
    with_metadata,
    with_tags,
)
from footfall.schemas import API_FEEDS, EVENT_SCHEMA, TAGS, text_fields
from footfall.scratch import resolve_storage_root
from footfall.sources.tables import Days, DayTable, PartitionValues

FEED_PARTITION_COLUMN = "feed_slug"

REJECTED_RECORD_SCHEMA = """
    page_id bigint, record_no int, feed string, fetch_day date,
    id string, created_at_text string, reason string, record string, recovered boolean
"""
BATCH_CHECK_SCHEMA = """
    feed string, fetch_day date, record_count bigint,
    missing_columns string, broken_walks bigint, passed boolean
"""
PARSED_WEB_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, *text_fields(*map(member_column, PARSED_MEMBERS), *TAGS)]
)


def feed_partition_value(feed: str) -> str:
    """Convert an API feed name to its partition value, e.g. `Web events` to `web_events`."""
    return re.sub(NON_SLUG_CHAR_PATTERN, "_", feed).lower()


class ParsedWebTable(DayTable):
    """A table that parses raw web events on write, after any shuffle, to reduce shuffle size."""

    def _lay_out(self, df: DataFrame, partitions: PartitionValues | None) -> DataFrame:
        raw_df = super()._lay_out(
            df.select(*EVENT_SCHEMA.names, self.folder.name), partitions
        )
        return with_tags(with_metadata(raw_df))


class Landing:
    """Landing zone tables: batches, rejected records, batch check results and parsed web events.

    `marked_batches` uses the same files as `batches` with an extra `recovered` column, which is true
    for rows recovered from quarantine and null for rows that landed directly.
    """

    def __init__(self, spark: SparkSession, root: str):
        def build_table(
            name: str, schema_ddl: str, date_col: str, is_small: bool
        ) -> DayTable:
            schema = StructType.fromDDL(f"{schema_ddl}, {FEED_PARTITION_COLUMN} string")
            return DayTable(
                spark,
                f"{root}/landing/{name}",
                schema,
                date_col,
                FEED_PARTITION_COLUMN,
                is_small,
            )

        self.spark, self.root = spark, root
        self.batches = build_table(
            "batches", EVENT_SCHEMA.toDDL(), "created_at", is_small=False
        )
        self.marked_batches = build_table(
            "batches",
            f"{EVENT_SCHEMA.toDDL()}, recovered boolean",
            "created_at",
            is_small=False,
        )
        self.rejects = build_table(
            "rejects", REJECTED_RECORD_SCHEMA, "fetch_day", is_small=True
        )
        self.checks = build_table(
            "checks", BATCH_CHECK_SCHEMA, "fetch_day", is_small=True
        )
        self.parsed_web = ParsedWebTable(
            spark, f"{root}/landing/parsed_web", PARSED_WEB_EVENT_SCHEMA, "created_at"
        )

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Landing":
        """Open the landing zone at `root` (a scratch path by default), creating missing tables."""
        landing = cls(spark, resolve_storage_root(spark, root))
        for table in (
            landing.marked_batches,
            landing.rejects,
            landing.checks,
            landing.parsed_web,
        ):
            table.create()
        return landing

    def feed(self, feed: str, days: Days) -> DataFrame:
        """Read the landed events of the `app` or `web` feed for `days`."""
        feed_filter = F.col(FEED_PARTITION_COLUMN) == feed_partition_value(
            API_FEEDS[feed]
        )
        return self.batches.read(days).filter(feed_filter).drop(FEED_PARTITION_COLUMN)

    def visits(self, days: Days, tags: Sequence[str] = TAGS) -> DataFrame:
        """Read the parsed web events for `days` that have at least one of `tags`."""
        parsed_df = self.parsed_web.read(days)
        if unparsed_tags := [tag for tag in tags if tag not in TAGS]:
            parsed_df = with_tags(parsed_df, unparsed_tags)
        return filter_tagged(parsed_df, tags)
