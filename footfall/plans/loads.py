"""Load steps and jobs for individual warehouse tables.

Functions that take a `Warehouse` are steps shared by the daily job and the backfill. The jobs
below them each run a single step against the landed batches in a data directory.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import midnight, on_days
from footfall.operators.attribution import first_touches, filter_unattributed_touches
from footfall.operators.events import count_by_day, split_valid_events
from footfall.operators.sequence import link_events
from footfall.operators.web import find_tagged_visits
from footfall.schedule import FIRST_LANDED_DAY, LAST_LANDED_DAY, RELOAD_DAY, day_range
from footfall.session import run_concurrently
from footfall.sources.inputs import read_events, read_web
from footfall.sources.warehouse import Warehouse


def load_events(
    warehouse: Warehouse, events: DataFrame, days: Collection[date]
) -> None:
    """Overwrite `days` in the event table. Rows missing a required value are quarantined."""
    valid_events, invalid_events = split_valid_events(events)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.event.replace_days(valid_events, days),
        lambda: warehouse.set_aside.replace_days(invalid_events, days),
    )


def rebuild_sequence(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the whole event_sequence table, since a late-arriving event can change any link."""
    warehouse.event_sequence.overwrite(link_events(events))


def refresh_metrics(
    warehouse: Warehouse, events: DataFrame, days: Collection[date]
) -> None:
    """Overwrite the event counts for `days`. Days with no events are left with no row."""
    counts = count_by_day(events.filter(on_days("created_at", days)))
    warehouse.event_metrics.replace_days(counts, days)


def attribute_new_users(
    warehouse: Warehouse, visits: DataFrame, days: Collection[date]
) -> None:
    """Overwrite `days` in the attribution table with the users first attributed on those days.

    Loading several days at once is equivalent to loading them in date order: a user is added only
    on the first of `days` with a visit, and only if not already attributed on an earlier day.
    """
    table = warehouse.attribution
    history = table.read(
        [day for day in table.days() if day < max(days) and day not in days]
    )
    touches = first_touches(visits.filter(on_days("created_at", days)), warehouse.tags)
    table.replace_days(filter_unattributed_touches(touches, history), days)


def reattribute_from(warehouse: Warehouse, visits: DataFrame, first_day: date) -> None:
    """Recompute attribution from `first_day` onwards, clearing days that no longer have rows."""
    table = warehouse.attribution
    visits_in_range = visits.filter(F.col("created_at") >= midnight(first_day))
    touches = first_touches(visits_in_range, warehouse.tags)
    table.replace_from(
        filter_unattributed_touches(touches, table.read_before(first_day)), first_day
    )


def load_event_day(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date = RELOAD_DAY
) -> DataFrame:
    """Overwrite one day of the event table with its landed batches, and return the table."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.event)
    load_events(warehouse, read_events(spark, data_dir), [day])
    return warehouse.event.read()


def event_sequence(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the table that links each identified event to its user's previous and next event."""
    warehouse = Warehouse.create(spark, root)
    rebuild_sequence(warehouse, read_events(spark, data_dir))
    return warehouse.event_sequence.read()


def event_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Recompute app and web event counts for a day or date range, and return the metrics table."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.event_metrics)
    refresh_metrics(
        warehouse, read_events(spark, data_dir), day_range(first_day, last_day)
    )
    return warehouse.event_metrics.read()


def first_touch_attribution(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date = RELOAD_DAY
) -> DataFrame:
    """Write one day's newly attributed users, and return the attribution table.

    Only earlier days count as history, so rerunning a past day can duplicate a user already
    attributed on a later day. `backfill_refresh` avoids this and `attribution_upsert` repairs it.
    """
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.attribution)
    visits = find_tagged_visits(read_web(spark, data_dir), tags=warehouse.tags)
    attribute_new_users(warehouse, visits, [day])
    return warehouse.attribution.read()
