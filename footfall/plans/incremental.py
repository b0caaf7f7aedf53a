"""Incremental nightly loads that automatically detect which days need loading."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.events import activity_counts, from_feed
from footfall.functions.times import midnight, on_days, utc_date
from footfall.operators.attribution import first_touches, filter_unattributed_touches
from footfall.operators.groups import named
from footfall.operators.skew import lookup
from footfall.operators.web import find_tagged_visits
from footfall.plans.loads import load_events, rebuild_sequence, refresh_metrics
from footfall.schedule import NIGHTLY_STARTS
from footfall.schemas import APP, WEB
from footfall.scratch import materialize, resolve_storage_root, temporary_scratch
from footfall.session import create_literal_df, run_concurrently
from footfall.sources.inputs import read_events
from footfall.sources.tables import Table
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def nightly_log(warehouse: Warehouse) -> Table:
    """Return the log of dates per completed run. `held_back` is the skip reason, null if loaded."""
    schema = StructType.fromDDL("started_at timestamp, date date, held_back string")
    table = Table(warehouse.spark, f"{warehouse.root}/nightly_log", schema, "date")
    table.create()
    return table


def run_nightly_load(
    events: DataFrame, root: str, started_at: datetime
) -> dict[date, str]:
    """Load every date with new rows since the last run, and return skipped dates with reasons.

    A run sees the `events` received before its start and created before that UTC day. A date is
    skipped while either feed is empty. The run log is written last, so a retry or the next run
    redoes interrupted work. A run that does not start after the last logged run is a no-op.
    """
    warehouse = Warehouse.create(events.sparkSession, root)
    run_log, started_at = nightly_log(warehouse), started_at.astimezone(UTC)
    (last_start,) = run_log.read().agg(F.max("started_at")).toArrow()[0].to_pylist()
    if last_start and last_start >= started_at:
        return {}

    visible = events.filter(_is_visible_at(started_at))
    new_days = warehouse.event.days_of(
        visible.filter(~_is_visible_at(last_start)) if last_start else visible
    )
    skip_reasons = _find_empty_feeds(visible, new_days)
    if not last_start or last_start.astimezone(UTC).date() < started_at.date():
        skip_reasons.setdefault(started_at.date() - timedelta(days=1), "no rows")
    if days := [day for day, reason in skip_reasons.items() if not reason]:
        _load_days(warehouse, visible.filter(on_days("created_at", days)), days)
    entries = [(started_at, *day_status) for day_status in skip_reasons.items()]
    run_log.append(
        create_literal_df(warehouse.spark, entries, run_log.schema).coalesce(1)
    )

    skipped_days = {
        day: reason for day, reason in sorted(skip_reasons.items()) if reason
    }
    for day, reason in skipped_days.items():
        log.warning("%s is held back: %s", day, reason)
    return skipped_days


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    starts: Sequence[datetime] = NIGHTLY_STARTS,
) -> DataFrame:
    """Run the nightly load for each start time, picking up new and late-arriving rows.

    Returns all four tables, with the start time of the run that last loaded each metrics date.
    """
    root = resolve_storage_root(spark, root)
    for started_at in starts:
        run_nightly_load(read_events(spark, data_dir), root, started_at)
    warehouse = Warehouse.create(spark, root)
    loads = nightly_log(warehouse).read().filter("held_back IS NULL")
    last_loads = materialize(
        loads.groupBy("date").agg(F.max("started_at").alias("loaded_at"))
    )
    snapshot = warehouse.snapshot()
    return lookup(snapshot, last_loads, ["date"], "left").select(
        *snapshot.columns, "loaded_at"
    )


def _is_visible_at(start: datetime) -> Column:
    day_start = midnight(start.astimezone(UTC).date())
    return (F.col("received_at") < start) & (F.col("created_at") < day_start)


def _find_empty_feeds(
    events: DataFrame, days: Sequence[date]
) -> dict[date, str | None]:
    events_by_day = events.filter(on_days("created_at", days)).groupBy(
        utc_date().alias("date")
    )
    return {
        row.date: next(
            (f"no {feed} rows" for feed in (APP, WEB) if not row[f"{feed}_rows"]), None
        )
        for row in events_by_day.agg(*named(activity_counts())).collect()
    }


def _load_days(warehouse: Warehouse, events: DataFrame, days: Sequence[date]) -> None:
    def update_attribution() -> None:
        """Upsert first touches. Loaded dates only gain rows, so a touch can only move earlier."""
        table = warehouse.attribution
        tags = warehouse.tags
        touches = first_touches(
            find_tagged_visits(events.filter(from_feed(WEB)), tags=tags), tags
        )
        with temporary_scratch(warehouse.spark):
            table.upsert(
                materialize(filter_unattributed_touches(touches, table.read())),
                ["user_id"],
            )

    load_events(warehouse, events, days)
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_sequence(warehouse, warehouse.event.read()),
        lambda: refresh_metrics(warehouse, warehouse.event.read(days), days),
        update_attribution,
    )
