"""Sessionize events by key using an inactivity gap.

Events less than one gap apart always share a session, so they are pre-aggregated into one span
per key and gap-sized time bucket. Only those spans are sorted and merged. With the default gap,
a key's window partition has at most 48 rows per day, regardless of its event count.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import to_micros, micros_between, period_number
from footfall.operators.groups import named

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame,
    key: str,
    aggregations: Mapping[str, Column],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return one row per key and time bucket with `started_at`, `ended_at` and `aggregations`."""
    return (
        events.groupBy(key, period_number("created_at", gap).alias("_period"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            *named(aggregations),
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    aggregations: Mapping[str, Column],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart into sessions numbered from 1.

    Sessions are spans too, so stored sessions can be merged with the spans of new events.
    """
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    last_active_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(last_active_at, "started_at") > to_micros(gap), F.lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.count_if("_opens").over(window))
        .groupBy(key, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *named(aggregations),
        )
    )
