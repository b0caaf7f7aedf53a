"""Jobs that refresh all four warehouse tables."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import on_days
from footfall.operators.attribution import first_touches
from footfall.operators.events import count_by_day, split_valid_events
from footfall.operators.groups import union_all
from footfall.operators.quality import (
    DataQualityError,
    profile_columns,
    build_landed_batch_report,
    get_rejected_days,
)
from footfall.operators.web import find_tagged_visits
from footfall.plans.ingest import land_pages
from footfall.plans.loads import (
    attribute_new_users,
    load_events,
    reattribute_from,
    rebuild_sequence,
    refresh_metrics,
)
from footfall.schedule import (
    FIRST_BACKFILL_DAY,
    FIRST_PENDING_DAY,
    LAST_BACKFILL_DAY,
    day_range,
)
from footfall.schemas import API_FEEDS, APP, WEB
from footfall.session import run_concurrently
from footfall.sources.inputs import (
    combine_feeds,
    read_events,
    read_feeds_with_inferred_schema,
    read_pages,
    read_web,
)
from footfall.sources.landing import Landing
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Called with a table's name and the days just loaded into it.
ProgressCallback = Callable[[str, Sequence[date]], None]


def log_progress(table_name: str, days: Sequence[date]) -> None:
    log.info("%s is up to date for %s", table_name, ", ".join(map(str, days)))


def run_days(
    pages: DataFrame,
    warehouse: Warehouse,
    days: Collection[date],
    on_progress: ProgressCallback = log_progress,
    allow_empty: bool = False,
    fail_on_rejects: bool = False,
) -> dict[date, str]:
    """Load the given days from API pages into all four tables.

    Days on which either feed fails validation are not loaded, and are returned with reasons.
    All writes are idempotent, so it is safe to rerun after a failure.
    """
    spark = warehouse.spark
    landing = Landing.create(spark, warehouse.root)
    feeds = list(API_FEEDS.values())
    rejected_days = land_pages(
        pages, landing, days, feeds, allow_empty, fail_on_rejects
    )
    days = sorted(set(days) - set(rejected_days))
    if not days:
        return rejected_days

    run_concurrently(
        spark,
        lambda: landing.parsed_web.replace_days(landing.feed(WEB, days), days),
        lambda: load_events(warehouse, landing.batches.read(days), days),
    )
    on_progress(warehouse.event.name, days)

    def update_sequence() -> None:
        rebuild_sequence(warehouse, warehouse.event.read())
        on_progress(warehouse.event_sequence.name, days)

    def update_metrics() -> None:
        refresh_metrics(warehouse, warehouse.event.read(days), days)
        on_progress(warehouse.event_metrics.name, days)

    def update_attribution() -> None:
        attribute_new_users(warehouse, landing.visits(days, warehouse.tags), days)
        on_progress(warehouse.attribution.name, days)

    run_concurrently(spark, update_sequence, update_metrics, update_attribution)
    return rejected_days


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    day: date = FIRST_PENDING_DAY,
    allow_empty: bool = False,
    fail_if_refused: bool = False,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Run the nightly job for one day, from API pages to all four tables, and return their rows.

    If the day is rejected, the reasons are logged and kept in the landing checks table;
    `fail_if_refused` also raises, so a scheduler sees the failure. `allow_empty` accepts empty
    feeds. With `fail_on_rejects`, one malformed record rejects the day, and any rejection raises.
    """
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir)
    pages = read_pages(spark, data_dir)
    if rejected_days := run_days(
        pages, warehouse, [day], log_progress, allow_empty, fail_on_rejects
    ):
        log.error("%s is refused and no table has changed: %s", day, rejected_days[day])
        if fail_if_refused or fail_on_rejects:
            raise DataQualityError(f"{day} is refused: {rejected_days[day]}")
    return warehouse.snapshot()


def backfill(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    visits: DataFrame,
    first_day: date,
    last_day: date,
) -> list[date]:
    """Reload a historical date range from each feed's landed rows, and return the skipped days.

    Days with an empty feed keep their existing events and counts. Attribution is recomputed from
    `first_day` onwards, because a backfilled visit can precede a first touch recorded on a later
    day. `visits` must therefore also cover all days after the range.
    """
    report = build_landed_batch_report(feeds, day_range(first_day, last_day))
    check_results = dict(report.select("date", "day_ok").collect())
    days = sorted(day for day, is_ok in check_results.items() if is_ok)

    def reload_days() -> None:
        load_events(warehouse, combine_feeds(feeds[WEB], feeds[APP]), days)
        run_concurrently(
            warehouse.spark,
            lambda: rebuild_sequence(warehouse, warehouse.event.read()),
            lambda: refresh_metrics(warehouse, warehouse.event.read(days), days),
        )

    run_concurrently(
        warehouse.spark,
        reload_days,
        lambda: reattribute_from(warehouse, visits, first_day),
    )
    return sorted(check_results.keys() - days)


def backfill_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = FIRST_BACKFILL_DAY,
    last_day: date = LAST_BACKFILL_DAY,
) -> DataFrame:
    """Backfill a date range from landed batches, and return the four updated tables.

    Batches landed under the root by the nightly job take precedence over those in `data_dir`, so
    users attributed on later days keep their attribution. Skipped days are logged.
    """
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir)
    feeds, visits = overlay_nightly_batches(
        read_feeds_with_inferred_schema(spark, data_dir), warehouse
    )
    for day in backfill(warehouse, feeds, visits, first_day, last_day):
        log.warning("Skipping %s: a feed has no rows or lacks a required column", day)
    return warehouse.snapshot()


def overlay_nightly_batches(
    feeds: Mapping[str, DataFrame], warehouse: Warehouse
) -> tuple[Mapping[str, DataFrame], DataFrame]:
    """Return each feed's rows and the tagged visits, preferring batches landed by the nightly job.

    A day's batches are used if they passed validation. Its visits are also used if it failed but
    was still loaded (e.g. with an empty feed allowed), as indicated by its parsed web batch.
    """
    landing = Landing.create(warehouse.spark, warehouse.root)
    landed_days = set(landing.checks.days())
    if not landed_days:
        return feeds, find_tagged_visits(feeds[WEB], tags=warehouse.tags)
    valid_days = landed_days - get_rejected_days(landing.checks.read()).keys()
    loaded_invalid_days = (landed_days - valid_days).intersection(
        landing.parsed_web.days()
    )
    feeds = {
        feed: union_all(
            df.filter(~on_days("created_at", valid_days)),
            landing.feed(feed, valid_days),
        )
        for feed, df in feeds.items()
    }
    web = feeds[WEB].filter(~on_days("created_at", loaded_invalid_days))
    visits = find_tagged_visits(web, tags=warehouse.tags)
    return feeds, union_all(visits, landing.visits(loaded_invalid_days, warehouse.tags))


def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the four tables, populate them from all landed batches and profile every column.

    The tables are also registered in the catalog, under `database` or a generated database name.
    """
    warehouse = Warehouse.create(spark, root)
    valid_events, invalid_events = split_valid_events(read_events(spark, data_dir))
    visits = find_tagged_visits(read_web(spark, data_dir), tags=warehouse.tags)
    run_concurrently(
        spark,
        lambda: warehouse.event.overwrite(valid_events),
        lambda: warehouse.set_aside.overwrite(invalid_events),
        lambda: rebuild_sequence(warehouse, valid_events),
        lambda: warehouse.event_metrics.overwrite(count_by_day(valid_events)),
        lambda: warehouse.attribution.overwrite(first_touches(visits, warehouse.tags)),
    )
    warehouse.register(database)
    return union_all(
        *(
            profile_columns(table.read(), table.name, table.schema)
            for table in warehouse.tables
        )
    )
