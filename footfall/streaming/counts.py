"""Streaming event counts by day, time window and acquisition source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import nulls_last
from footfall.functions.events import has_type, is_anonymous
from footfall.functions.times import utc_date
from footfall.operators.events import count_by_day
from footfall.operators.groups import first_per_key
from footfall.operators.skew import lookup
from footfall.operators.web import find_tagged_visits
from footfall.schemas import APP_ONLY_COLUMNS, EVENT_METRICS_SCHEMA
from footfall.scratch import materialize
from footfall.sources.inputs import read_input
from footfall.sources.tables import MonthTable, Table
from footfall.streaming.job import BOTH_FEEDS, CountingJob


class MetricsStream(CountingJob):
    """Counts app and web events per day."""

    name = "event_metrics"
    inputs = BOTH_FEEDS
    columns = EVENT_METRICS_SCHEMA.simpleString()
    key = ("date",)
    dated_by = "date"
    layout = Table

    def transform(self, web: DataFrame, app: DataFrame) -> DataFrame:
        return web.unionByName(app).select("created_at", *APP_ONLY_COLUMNS)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return count_by_day(batch_df)


class CampaignWindowStream(CountingJob):
    """Counts tagged web events per sliding window and source."""

    name = "campaign_windows"
    inputs = ("web_events",)
    columns = """window_start timestamp, window_end timestamp, utm_source string,
                 events bigint, anonymous_events bigint"""
    key = ("window_start", "window_end", "utm_source")
    dated_by = "window_start"
    layout = MonthTable

    def transform(self, web: DataFrame) -> DataFrame:
        return find_tagged_visits(web).select("created_at", "user_id", "utm_source")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(
                F.window("created_at", "1 hour", "15 minutes"), "utm_source"
            )
            .agg(
                F.count("*").alias("events"),
                F.count_if(is_anonymous()).alias("anonymous_events"),
            )
            .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
            .drop("window")
        )


class AttributedActivityStream(CountingJob):
    """Enriches events with their user's stored attribution and aggregates them into daily counts.

    The join runs per micro-batch so that skewed user IDs can be salted, which a stream-static
    join does not allow.
    """

    name = "attributed_activity"
    inputs = BOTH_FEEDS
    columns = (
        "date date, status string, utm_source string, events bigint, purchases bigint"
    )
    key = ("date", "status", "utm_source")
    dated_by = "date"
    layout = Table

    def __init__(self, attribution: DataFrame, root: str | None = None):
        super().__init__(attribution.sparkSession, root)
        touches = attribution.select("user_id", "visited_at", "utm_source")
        first_touches = first_per_key(
            touches, ["user_id"], ["visited_at", *nulls_last("utm_source")]
        )
        self._credits = materialize(first_touches)

    def transform(self, web: DataFrame, app: DataFrame) -> DataFrame:
        return web.unionByName(app).select("user_id", "created_at", "event_type")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        is_attributed = F.expr("visited_at <= created_at")
        status = F.when(is_anonymous(), "anonymous").when(is_attributed, "attributed")
        return (
            lookup(batch_df, self._credits, ["user_id"], "left")
            .groupBy(
                utc_date().alias("date"),
                status.otherwise("unattributed").alias("status"),
                F.when(is_attributed, F.col("utm_source")).alias("utm_source"),
            )
            .agg(
                F.count("*").alias("events"),
                F.count_if(has_type("purchase")).alias("purchases"),
            )
        )


def stream_event_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the daily app and web counts, including late-arriving events."""
    return MetricsStream(spark, root).replay(data_dir)


def stream_campaign_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count tagged web events per source in one-hour windows that slide by fifteen minutes."""
    return CampaignWindowStream(spark, root).replay(data_dir)


def stream_attributed_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the daily event and purchase counts per acquisition source."""
    attribution = read_input(spark, data_dir, "stored_attribution")
    return AttributedActivityStream(attribution, root).replay(data_dir)
