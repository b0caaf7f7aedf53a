"""Backfill pending days, using a run log to resume interrupted jobs."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.groups import first_per_key, union_all
from footfall.plans.loads import reattribute_from
from footfall.plans.refresh import ProgressCallback, log_progress, run_days
from footfall.schedule import FIRST_PENDING_DAY, LAST_PENDING_DAY, day_range
from footfall.session import create_literal_df
from footfall.sources.inputs import read_pages
from footfall.sources.landing import Landing
from footfall.sources.tables import Table
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNFINISHED = "unfinished"
DONE = "done"
REFUSED = "refused"


class RunLog:
    """Append-only log of each day's processing status. The latest entry per day is current."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(
            "day date, status string, reason string, entry_no bigint"
        )
        self._table = Table(spark, f"{root}/run_log", schema)
        self._table.create()
        latest_entries = self.read().collect()
        self.statuses = {entry.day: entry.status for entry in latest_entries}
        self._last_entry_no = max(
            (entry.entry_no for entry in latest_entries), default=0
        )

    def read(self) -> DataFrame:
        """Return each day's current status, with the reason if it was rejected."""
        return first_per_key(self._table.read(), ["day"], [F.negative("entry_no")])

    def record(self, statuses: Mapping[date, str], reasons: Mapping[date, str]) -> None:
        self._last_entry_no += 1
        entries = [
            (day, status, reasons.get(day), self._last_entry_no)
            for day, status in statuses.items()
        ]
        self._table.append(
            create_literal_df(self._table.spark, entries, self._table.schema).coalesce(
                1
            )
        )
        self.statuses.update(statuses)


def catch_up(
    pages: DataFrame,
    root: str,
    days: Sequence[date],
    days_per_step: int = 7,
    retry_refused: bool = False,
    progress: ProgressCallback = log_progress,
    repair_later_days: bool = True,
) -> DataFrame:
    """Run the daily job for any of `days` that are still pending, and return the run log.

    Days are marked unfinished before their first write and done after their last, so interrupted
    days are reprocessed on the next run. The days in a step share one scan of the pages and one
    rebuild of event_sequence; the result does not depend on `days_per_step`. The daily job only
    looks back at earlier days, so `repair_later_days` also recomputes attribution for users
    attributed to later days, which is required when retrying a rejected day.
    """
    warehouse = Warehouse.create(pages.sparkSession, root)
    run_log = RunLog(pages.sparkSession, root)
    terminal_statuses = (DONE,) if retry_refused else (DONE, REFUSED)
    pending_days = sorted(
        day for day in days if run_log.statuses.get(day) not in terminal_statuses
    )
    for step_days in batched(pending_days, days_per_step):
        run_log.record(dict.fromkeys(step_days, UNFINISHED), {})
        rejected_days = run_days(pages, warehouse, step_days, progress)
        if repair_later_days and (loaded_days := set(step_days) - rejected_days.keys()):
            _repair_attribution(warehouse, min(loaded_days))
        run_log.record(
            {day: REFUSED if day in rejected_days else DONE for day in step_days},
            rejected_days,
        )
        for day, reason in rejected_days.items():
            log.error("%s is refused: %s", day, reason)
    return run_log.read()


def _repair_attribution(warehouse: Warehouse, first_day: date) -> None:
    """Recompute attribution from `first_day` onward.

    Uses landed visits for days loaded by the daily job, and stored attribution rows for other days.
    """
    landing = Landing(warehouse.spark, warehouse.root)
    loaded_days = [day for day in landing.parsed_web.days() if day >= first_day]
    fallback_days = {
        day for day in warehouse.attribution.days() if day >= first_day
    }.difference(loaded_days)
    stored_df = warehouse.attribution.read(fallback_days).withColumnRenamed(
        "visited_at", "created_at"
    )
    visits_df = union_all(landing.visits(loaded_days, warehouse.tags), stored_df)
    reattribute_from(warehouse, visits_df, first_day)


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = FIRST_PENDING_DAY,
    last_day: date = LAST_PENDING_DAY,
    retry_refused: bool = False,
) -> DataFrame:
    """Load all pending days in a date range into the four tables and return each day's status."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir)
    pages = read_pages(spark, data_dir)
    days = day_range(first_day, last_day)
    return catch_up(pages, warehouse.root, days, retry_refused=retry_refused).drop(
        "entry_no"
    )


class SimulatedFailure(Exception):
    """Raised between two table writes to test job recovery."""


def stop_after(table_name: str, day: date) -> ProgressCallback:
    """Return a progress callback that fails the job once `day` is written to `table_name`."""

    def fail_after_write(written_table: str, days: Sequence[date]) -> None:
        if written_table == table_name and day in days:
            raise SimulatedFailure(f"stopped after {table_name} took {day}")

    return fail_after_write


def catch_up_after_stop(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = FIRST_PENDING_DAY,
    last_day: date = LAST_PENDING_DAY,
    stop_day: date = FIRST_PENDING_DAY + timedelta(days=1),
) -> DataFrame:
    """Simulate a failure partway through a backfill, resume it and return a warehouse snapshot.

    The first attempt fails when `stop_day` has been written only to the event table. The second
    resumes using only the state persisted under the root.
    """
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir)
    pages = read_pages(spark, data_dir)
    days = day_range(first_day, last_day)
    with suppress(SimulatedFailure):
        inject_failure = stop_after(warehouse.event.name, stop_day)
        catch_up(
            pages,
            warehouse.root,
            days,
            1,
            progress=inject_failure,
            repair_later_days=False,
        )
    catch_up(pages, warehouse.root, days, repair_later_days=False)
    return warehouse.snapshot()
