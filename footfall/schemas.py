"""Column names and schemas for the input and warehouse tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

APP, WEB = "app", "web"

# The API name of each feed.
API_FEEDS = {APP: "App events", WEB: "Web events"}

# Required columns for each feed. Their values may still be null.
_COMMON_COLUMNS = ("id", "created_at", "ip_address", "device_id", "user_id", "uuid")
FEED_COLUMNS = {
    APP: (*_COMMON_COLUMNS, "device_type", "platform"),
    WEB: (*_COMMON_COLUMNS, "user_email", "metadata"),
}
REQUIRED_FIELDS = {API_FEEDS[feed]: names for feed, names in FEED_COLUMNS.items()}

APP_ONLY_COLUMNS = ("device_type", "platform", "event_properties")

# The column holding each feed's free-form JSON payload.
JSON_COLUMNS = {APP: "event_properties", WEB: "metadata"}

# Campaign tags stored in the attribution table, in column order.
TAGS = (
    "utm_campaign",
    "utm_content",
    "utm_device",
    "utm_medium",
    "utm_source",
    "utm_term",
)


def text_fields(*names: str, nullable: bool = True) -> list[StructField]:
    return [StructField(name, StringType(), nullable) for name in names]


def count_fields(*names: str) -> list[StructField]:
    """Build non-nullable count fields that default to zero when omitted on write."""
    return [StructField(name, LongType(), False, {"default": 0}) for name in names]


def required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


EVENT_SCHEMA = StructType(
    [
        StructField("id", StringType(), False),
        StructField("created_at", TimestampType(), False),
        *text_fields("ip_address", "device_id", nullable=False),
        StructField("user_id", StringType()),
        *text_fields("uuid", "event_type", nullable=False),
        *text_fields(*APP_ONLY_COLUMNS, "user_email", "metadata"),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

EVENT_SEQUENCE_SCHEMA = StructType(
    [
        *text_fields("id", "user_id", nullable=False),
        *text_fields("previous_id", "next_id"),
    ]
)

EVENT_METRICS_SCHEMA = StructType(
    [
        StructField("date", DateType(), False),
        *count_fields("nb_app_events", "nb_web_events"),
    ]
)


def build_attribution_schema(tags: Sequence[str]) -> StructType:
    visited_at = StructField("visited_at", TimestampType(), False)
    return StructType(
        [*text_fields("user_id", nullable=False), visited_at, *text_fields(*tags)]
    )


ATTRIBUTION_SCHEMA = build_attribution_schema(TAGS)

# One row per event delivery. A feed can deliver the same event more than once.
DELIVERY_SCHEMA = StructType(
    [*EVENT_SCHEMA, StructField("received_at", TimestampType(), False)]
)

# An event that cannot be loaded into the warehouse, with the rejection reason.
QUARANTINED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, StructField("reason", StringType(), False)]
)

# One row per API response.
FEED_PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType(), False),
        StructField("source_id", LongType(), False),
        StructField("feed", StringType(), False),
        StructField("fetch_day", DateType(), False),
        StructField("request_offset", StringType()),
        StructField("fetched_at", TimestampType(), False),
        StructField("body", StringType()),
    ]
)

# Daily counts as exported by the legacy warehouse.
STORED_METRICS_SCHEMA = StructType(
    [
        StructField("metric_date", DateType(), False),
        StructField("nb_app_events", IntegerType(), False),
        StructField("nb_web_events", IntegerType(), False),
    ]
)

# A request to delete a user's data from the warehouse.
ERASURE_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("user_id", StringType()),
        StructField("requested_at", TimestampType(), False),
    ]
)
