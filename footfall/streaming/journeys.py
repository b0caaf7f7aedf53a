"""Streaming jobs for device sessionization and campaign visit conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.events import has_type, is_anonymous
from footfall.functions.times import TICK, to_micros, micros_between, utc_date
from footfall.operators.events import filter_identified_events
from footfall.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from footfall.operators.temporal import as_of_join
from footfall.operators.web import find_tagged_visits
from footfall.schemas import EVENT_SCHEMA
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.tables import DayTable
from footfall.streaming.job import BOTH_FEEDS, MergingJob

CONVERSION_WINDOW = timedelta(hours=1)
_DAY = timedelta(days=1)


class DeviceSessionStream(MergingJob):
    """Merges new events into the existing sessions that they extend or bridge.

    Sessions are partitioned by end date, so those that ended well before a batch begins are pruned.
    """

    name = "device_sessions"
    inputs = ("web_events",)
    columns = """device_id string, started_at timestamp, ended_at timestamp,
                 events bigint, anonymous_events bigint, purchases bigint"""
    key = ("device_id", "ended_at")
    dated_by = "ended_at"

    def transform(self, web_events: DataFrame) -> DataFrame:
        device_events = web_events.filter("device_id IS NOT NULL")
        return device_events.select("device_id", "created_at", "user_id", "event_type")

    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        (first_day,) = batch_df.agg(utc_date(F.min("created_at") - SESSION_GAP)).first()
        if first_day is None:
            return
        count_exprs = {
            "events": F.count("*"),
            "anonymous_events": F.count_if(is_anonymous()),
            "purchases": F.count_if(has_type("purchase")),
        }
        first_activity = batch_df.groupBy("device_id").agg(
            F.min("created_at").alias("active_from")
        )
        reopened_df = materialize(
            self.table.read([day for day in self.table.days() if day >= first_day])
            .join(first_activity, "device_id")
            .filter(micros_between("ended_at", "active_from") <= to_micros(SESSION_GAP))
            .drop("active_from")
        )
        spans = build_activity_spans(batch_df, "device_id", count_exprs).unionByName(
            reopened_df
        )
        sessions = merge_spans(
            spans, "device_id", {name: F.sum(name) for name in count_exprs}
        )
        self.table.upsert(
            materialize(sessions), self.key, retired=reopened_df, change=change_id
        )


class VisitConversionStream(MergingJob):
    """Matches tagged views to subsequent purchases, regardless of arrival order.

    Purchases are stored by day so that late-arriving visits can be matched. Each batch recomputes
    only the day partitions that its rows can affect.
    """

    name = "visit_conversions"
    inputs = BOTH_FEEDS
    columns = """user_id string, visit_id string, visited_at timestamp,
                 purchase_id string, purchased_at timestamp"""
    key = ("user_id", "visit_id", "visited_at")
    dated_by = "visited_at"

    @property
    def _purchases(self) -> DayTable:
        schema = StructType(
            [EVENT_SCHEMA[name] for name in ("user_id", "id", "created_at")]
        )
        return DayTable(self.spark, f"{self.folder}/purchases", schema, "created_at")

    def transform(self, web_events: DataFrame, app_events: DataFrame) -> DataFrame:
        columns = ("user_id", "id", "created_at", "event_type")
        views = find_tagged_visits(web_events.filter(has_type("view"))).select(*columns)
        purchases = (
            web_events.unionByName(app_events)
            .filter(has_type("purchase"))
            .select(*columns)
        )
        return filter_identified_events(views.union(purchases))

    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        # A retried batch appends duplicate purchases, which cannot change the earliest match.
        batch_days, _ = run_concurrently(
            self.spark,
            lambda: self._purchases.days_of(batch_df),
            lambda: self._purchases.append(batch_df.filter(has_type("purchase"))),
        )
        visit_days = {*batch_days, *(day - _DAY for day in batch_days)}
        purchases = (
            self._purchases.read({*visit_days, *(day + _DAY for day in visit_days)})
            .groupBy("user_id", F.col("created_at").alias("purchased_at"))
            .agg(F.min("id").alias("purchase_id"))
        )
        new_visits = batch_df.filter(has_type("view")).select(
            "user_id", "id", "created_at"
        )
        visits = (
            self.table.read(visit_days).select(*self.key).union(new_visits).distinct()
        )
        tolerance = CONVERSION_WINDOW - TICK
        matched_df = as_of_join(
            visits,
            purchases,
            ["user_id"],
            "visited_at",
            "purchased_at",
            tolerance,
            forward=True,
        )
        self.table.rewrite(matched_df, visit_days, change=change_id)


def stream_device_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally sessionize web events by device, merging sessions bridged by a late event."""
    return DeviceSessionStream(spark, root).replay(data_dir)


def stream_visit_conversions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally match each tagged view to the user's first purchase within the next hour."""
    return VisitConversionStream(spark, root).replay(data_dir)
