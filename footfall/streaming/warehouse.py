"""Streaming jobs that maintain the event, attribution and event_sequence tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.attribution import VISIT_COLUMNS, first_visits
from footfall.operators.events import (
    filter_identified_events,
    get_latest_versions,
    split_valid_events,
)
from footfall.operators.sequence import LEAD_IN, PLACE, link_changes
from footfall.operators.web import find_tagged_visits
from footfall.schemas import (
    ATTRIBUTION_SCHEMA,
    DELIVERY_SCHEMA,
    QUARANTINED_EVENT_SCHEMA,
    TAGS,
)
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.tables import MonthTable, Table
from footfall.streaming.day_index import DayIndex
from footfall.streaming.job import BOTH_FEEDS, MergingJob


class IndexedJob(MergingJob):
    """A job whose table is partitioned by date and indexed on its first key column for updates."""

    @property
    def index(self) -> DayIndex:
        return DayIndex(self.spark, f"{self.folder}/index", self.key[0])


class EventStream(IndexedJob):
    """Maintains the latest version of each event."""

    name = "event"
    inputs = BOTH_FEEDS
    columns = DELIVERY_SCHEMA.simpleString()
    key = ("id",)
    dated_by = "created_at"

    def transform(self, web_events: DataFrame, app_events: DataFrame) -> DataFrame:
        return web_events.unionByName(app_events)

    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        valid_df, invalid_df = split_valid_events(batch_df)
        quarantine = Table(
            self.spark, f"{self.folder}/set_aside/{change_id}", QUARANTINED_EVENT_SCHEMA
        )
        run_concurrently(
            self.spark,
            lambda: self.index.add(valid_df),
            lambda: quarantine.overwrite(invalid_df),
        )
        days = self.index.days_with(valid_df)
        latest_df = get_latest_versions(self.table.read(days).unionByName(valid_df))
        self.table.rewrite(latest_df, days, change=change_id)

    def read_set_aside(self) -> DataFrame:
        """Return the events quarantined for missing a required value, with rejection reasons."""
        reader = self.spark.read.schema(QUARANTINED_EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/set_aside")


class FirstTouchStream(IndexedJob):
    """Maintains each user's earliest tagged visit, storing its id to break future ties."""

    name = "attribution"
    inputs = ("web_events",)
    columns = ", ".join(
        [
            "user_id string, created_at timestamp, id string",
            *(f"{tag} string" for tag in TAGS),
        ]
    )
    key = ("user_id", "created_at")
    dated_by = "created_at"
    layout = MonthTable

    def transform(self, web_events: DataFrame) -> DataFrame:
        return find_tagged_visits(filter_identified_events(web_events)).select(
            *VISIT_COLUMNS
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return first_visits(batch_df)

    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        candidate_df = self.table.read(self.index.days_with(batch_df))
        existing_df = candidate_df.join(batch_df, "user_id", "left_semi")
        changed_df = materialize(
            first_visits(existing_df.unionByName(batch_df)).subtract(existing_df)
        )
        self.index.add(changed_df)
        stale_df = candidate_df.join(changed_df, "user_id", "left_semi")
        self.table.upsert(changed_df, self.key, retired=stale_df, change=change_id)

    def read(self) -> DataFrame:
        first_touches = self.table.read().withColumnRenamed("created_at", "visited_at")
        return first_touches.select(*ATTRIBUTION_SCHEMA.names)


class SequenceStream(IndexedJob):
    """Maintains each event's previous and next links. Duplicate deliveries are ignored."""

    name = "event_sequence"
    inputs = BOTH_FEEDS
    columns = "id string, user_id string, created_at timestamp, previous_id string, next_id string"
    key = PLACE
    dated_by = "created_at"

    def transform(self, web_events: DataFrame, app_events: DataFrame) -> DataFrame:
        return filter_identified_events(web_events.unionByName(app_events)).select(
            *PLACE
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def merge(self, batch_df: DataFrame, change_id: str) -> None:
        existing_events = self.table.read(self.table.days_of(batch_df))
        new_events = materialize(
            batch_df.join(existing_events, list(PLACE), "left_anti")
        )
        self.index.add(new_events)
        context_events = self.table.read(
            self.index.days_around(new_events, lead_in=LEAD_IN)
        )
        new_links = materialize(
            link_changes(context_events, new_events).filter("change > 0")
        )
        self.table.upsert(new_links, self.key, change=change_id)


def stream_event_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert events from the app and web streams, keeping the latest row per event id."""
    return EventStream(spark, root).replay(data_dir)


def stream_first_touch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain first-touch attribution, updating a user when an earlier visit arrives late."""
    return FirstTouchStream(spark, root).replay(data_dir)


def stream_event_sequence(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Link each user's events as they arrive, even out of order, without a nightly rebuild."""
    return SequenceStream(spark, root).replay(data_dir)
