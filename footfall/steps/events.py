"""Steps that transform landed batches into the event_sequence and event_metrics tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import nulls_last
from footfall.functions.events import channel
from footfall.functions.times import between_days, is_midnight, utc_date
from footfall.operators.events import count_by_day, filter_identified_events
from footfall.operators.groups import first_per_key
from footfall.operators.ordered import sort_balanced
from footfall.operators.quality import build_landed_batch_report
from footfall.operators.sequence import link_events
from footfall.schedule import FIRST_LANDED_DAY, LAST_LANDED_DAY, day_range
from footfall.schemas import EVENT_COLUMNS
from footfall.sources.inputs import (
    read_events,
    read_feeds_with_inferred_schema,
    read_input,
)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the events of both feeds without deduplicating."""
    return read_events(spark, data_dir).select("feed", *EVENT_COLUMNS)


def check_non_empty(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Count rows per feed and scheduled day, reporting zero for empty batches."""
    feeds = read_feeds_with_inferred_schema(spark, data_dir)
    report = build_landed_batch_report(feeds, day_range(first_day, last_day))
    return report.selectExpr(
        "feed", "date", "row_count", "row_count > 0 AS passed"
    ).distinct()


def day_window(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
    include_midnight: bool = True,
) -> DataFrame:
    """Filter events to a date range and assign each to its load date.

    If `include_midnight` is false, drop events at exactly midnight, as an exclusive lower bound
    on each day would.
    """
    events = read_events(spark, data_dir).filter(
        between_days("created_at", first_day, last_day)
    )
    if not include_midnight:
        events = events.filter(~is_midnight("created_at"))
    return events.select(utc_date().alias("date"), "feed", "id", "created_at")


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have a user ID and are therefore included in sequences."""
    return filter_identified_events(read_events(spark, data_dir)).select(
        "feed", "id", "created_at", "user_id"
    )


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all events by timestamp, then ID and feed."""
    sort_keys = ["created_at", "id", "feed"]
    return sort_balanced(
        read_events(spark, data_dir).select(*sort_keys, "user_id"), sort_keys
    )


def previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each event to the same user's previous event."""
    return link_events(read_events(spark, data_dir)).drop("next_id")


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each event to the same user's next event."""
    return link_events(read_events(spark, data_dir)).drop("previous_id")


def first_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest event, tagged or not, with their total event count."""
    events = filter_identified_events(read_events(spark, data_dir))
    return first_per_key(
        events.select("user_id", "created_at", "id", "feed", "event_type"),
        ["user_id"],
        ["created_at", "id", "feed", *nulls_last("event_type")],
        events=F.count("*"),
    )


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with the channel (app or web) it is counted under."""
    events = read_events(spark, data_dir)
    return events.select("feed", "id", "created_at", channel().alias("channel"))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app and web events per day in the stored event table, as a metrics refresh would."""
    return count_by_day(read_input(spark, data_dir, "stored_events"))
