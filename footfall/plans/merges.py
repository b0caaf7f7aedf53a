"""Jobs that merge into warehouse tables by key instead of overwriting whole days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import nulls_last
from footfall.operators.attribution import first_touches
from footfall.operators.events import (
    get_latest_versions,
    split_valid_events,
    with_merge_action,
)
from footfall.operators.groups import first_per_key
from footfall.operators.sequence import apply_link_changes, link_changes, net_changes
from footfall.operators.skew import lookup
from footfall.operators.web import find_tagged_visits
from footfall.plans.loads import rebuild_sequence
from footfall.schedule import LAST_SEQUENCE_REBUILD
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.inputs import read_events, read_web
from footfall.sources.warehouse import Warehouse


def merge_events(warehouse: Warehouse, events: DataFrame, name: str) -> DataFrame:
    """Upsert the latest version of each incoming event, replacing all existing rows with its id.

    Only day partitions containing those ids are read and rewritten. Rows missing a required
    value are quarantined under the merge's `name`. Returns each merged `id` with its `action`.
    """
    valid_events, invalid_events = split_valid_events(events)
    days, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.event.days_touched(valid_events, ["id"]),
        lambda: warehouse.set_aside_by(name).overwrite(invalid_events),
    )
    existing = warehouse.event.read(days)
    incoming = materialize(
        with_merge_action(get_latest_versions(valid_events), existing)
    )
    actions = incoming.select("id", "action")
    unmatched = lookup(existing, actions, ["id"], "left_anti")
    warehouse.event.rewrite(unmatched.unionByName(incoming.drop("action")), days)
    return actions


def merge_attribution(warehouse: Warehouse, touches: DataFrame) -> DataFrame:
    """Merge `touches` into the attribution table, deduplicating to each user's earliest visit.

    Existing rows take precedence on ties. Returns each user's `action` (inserted, replaced or
    kept) and pre-merge row count (`stored_rows`).
    """
    existing = warehouse.attribution.read().withColumn("is_new", F.lit(False))
    earliest_touches = first_per_key(
        existing.unionByName(touches.withColumn("is_new", F.lit(True))),
        ["user_id"],
        ["visited_at", "is_new", *nulls_last(*warehouse.tags)],
        stored_rows=F.expr("count_if(NOT is_new)"),
    )
    action_sql = "CASE WHEN stored_rows = 0 THEN 'inserted' WHEN is_new THEN 'replaced' ELSE 'kept' END"
    merged = materialize(earliest_touches.withColumn("action", F.expr(action_sql)))
    warehouse.attribution.upsert(
        merged.filter("is_new OR stored_rows > 1"), ["user_id"]
    )
    return merged.select("user_id", "action", "stored_rows")


def event_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, name: str = "landed"
) -> DataFrame:
    """Upsert all landed events into the event table by id, including late and corrected rows.

    Returns the merged table with each row's `action`; `kept` rows had no incoming match.
    """
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.event)
    actions = merge_events(warehouse, read_events(spark, data_dir), name)
    return lookup(warehouse.event.read(), actions, ["id"], "left").fillna(
        "kept", "action"
    )


def attribution_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair the attribution table after days were run out of order, and return it."""
    warehouse = Warehouse.create(spark, root)
    warehouse.import_stored(data_dir, warehouse.attribution)
    visits = find_tagged_visits(read_web(spark, data_dir), tags=warehouse.tags)
    actions = merge_attribution(warehouse, first_touches(visits, warehouse.tags))
    return warehouse.attribution.read().join(actions, "user_id")


def event_sequence_late_patch(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rebuilt_at: datetime = LAST_SEQUENCE_REBUILD,
) -> DataFrame:
    """Patch event_sequence with events received since its last rebuild, and return the changes.

    The table is first written as of `rebuilt_at`; then only the buckets of users with new events
    are rewritten. An updated link produces one negative and one positive `change` row.
    """
    warehouse = Warehouse.create(spark, root)
    events = read_events(spark, data_dir)
    before_rebuild = F.col("received_at") < rebuilt_at
    existing = events.filter(before_rebuild)
    late_events = events.filter(~before_rebuild)
    changes, _ = run_concurrently(
        spark,
        lambda: materialize(
            net_changes(link_changes(existing, late_events).drop("created_at"))
        ),
        lambda: rebuild_sequence(warehouse, existing),
    )
    table = warehouse.event_sequence
    buckets = table.buckets_of(changes)
    table.rewrite(apply_link_changes(table.read(buckets), changes), buckets)
    return changes.select(*table.schema.names, "change")
