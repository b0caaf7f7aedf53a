"""Data retention jobs: process user erasure requests and archive old events."""

import json
from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import nulls_last
from footfall.functions.events import is_anonymous
from footfall.operators.events import filter_identified_events
from footfall.operators.groups import union_all
from footfall.operators.ordered import with_lag_lead
from footfall.operators.skew import lookup
from footfall.plans.loads import rebuild_sequence, refresh_metrics
from footfall.schedule import FIRST_LANDED_DAY
from footfall.schemas import EVENT_COLUMNS
from footfall.scratch import materialize, temporary_scratch
from footfall.session import run_concurrently
from footfall.sources.files import HadoopFileSystem
from footfall.sources.inputs import read_input
from footfall.sources.tables import BucketTable, Table
from footfall.sources.warehouse import Warehouse


def erase_user_data(requests: DataFrame, root: str) -> None:
    """Delete the requested users' rows under `root`, including archived and quarantined rows.

    Only affected partitions are rewritten. Links never cross users, so other users' stay valid.
    Metrics are refreshed before events are deleted, so a retry can still find the affected days.
    """
    warehouse = Warehouse.create(requests.sparkSession, root)

    def exclude_users(df: DataFrame) -> DataFrame:
        return lookup(df, users, ["user_id"], "left_anti")

    def erase_from(table: Table) -> None:
        table.create()
        matched = lookup(table.read(), users, ["user_id"], "left_semi")
        partitions = (
            table.buckets_of(matched)
            if isinstance(table, BucketTable)
            else table.days_of(matched)
        )
        if partitions:
            retained = exclude_users(table.read(partitions))
            if table is warehouse.event:
                refresh_metrics(warehouse, retained, partitions)
            table.rewrite(retained, partitions)
        for copy in table.leftover_copies():
            copy.overwrite(materialize(exclude_users(copy.read())))

    tables = (warehouse.event, warehouse.event_sequence, warehouse.attribution)
    with temporary_scratch(warehouse.spark):
        users = materialize(
            filter_identified_events(requests).select("user_id").distinct()
        )
        tasks = (
            partial(erase_from, table) for table in (*tables, *warehouse.side_tables())
        )
        run_concurrently(warehouse.spark, *tasks)


def erase_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply user erasure requests to all four tables, and return the resulting snapshot.

    User ids must match exactly. Inputs and the landing area are not modified, so rerun the erasure
    after backfilling from them.
    """
    warehouse = _get_or_create_warehouse(spark, data_dir, root)
    warehouse.import_stored(data_dir)
    erase_user_data(read_input(spark, data_dir, "erasure_requests"), warehouse.root)
    return warehouse.snapshot()


def archive_before(warehouse: Warehouse, first_kept_day: date) -> None:
    """Move events before `first_kept_day` to the archive, and rebuild event_sequence from the rest.

    Each move is recorded in a write-ahead log, and each table tracks the moves it has applied.
    Interrupted moves are therefore completed first, and no row is archived twice.
    """
    archive = warehouse.archive
    archive.create()
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    wal_dir = f"{archive.path}.moves"

    def apply_move(move_id: str, days: Sequence[date]) -> None:
        to_archive = warehouse.event.read(days)
        if not archive.has_applied(move_id):
            archive.rewrite(archive.read(days).union(to_archive), days, move_id)
        warehouse.event.rewrite(to_archive.limit(0), days, move_id)

    for move_id in filter(str.isalnum, fs.names_in(wal_dir)):
        if not warehouse.event.has_applied(move_id):
            logged_days = json.loads(fs.read_text(f"{wal_dir}/{move_id}"))
            apply_move(move_id, list(map(date.fromisoformat, logged_days)))
    expired = warehouse.event.read(
        [day for day in warehouse.event.days() if day < first_kept_day]
    )
    if days := warehouse.event.days_of(expired):
        move_id = uuid4().hex
        fs.create_text(f"{wal_dir}/{move_id}", json.dumps(days, default=str))
        apply_move(move_id, days)
    rebuild_sequence(warehouse, warehouse.event.read())


def archive_old_events(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_kept_day: date = FIRST_LANDED_DAY,
) -> DataFrame:
    """Archive old partitions of the event table to bound the size of nightly rebuilds.

    Returns both archived and retained rows, the latter with their links in the new event_sequence.
    """
    warehouse = _get_or_create_warehouse(spark, data_dir, root)
    archive_before(warehouse, first_kept_day)
    archived = warehouse.archive.read().withColumn("archived", F.lit(True))
    retained = warehouse.event.read().withColumn("archived", F.lit(False))
    # event_sequence has no unique join key, so recompute links on full rows with the same ordering.
    tiebreaker = F.struct(*nulls_last(*EVENT_COLUMNS[2:]))
    linked = with_lag_lead(
        filter_identified_events(retained).withColumn("ties", tiebreaker),
        ["user_id"],
        ["created_at", "id", "ties"],
        previous_id=("id", -1),
        next_id=("id", 1),
    )
    all_events = union_all(
        archived, retained.filter(is_anonymous()), linked.drop("ties")
    )
    return all_events.select("archived", *EVENT_COLUMNS, "previous_id", "next_id")


def _get_or_create_warehouse(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    """Return the warehouse at `root`, seeding a new one with the stored events and their links."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.event)
    if warehouse.event_sequence.is_unwritten():
        rebuild_sequence(warehouse, warehouse.event.read())
    return warehouse
