"""Maintain an SCD Type 2 history of the user on each device."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.events import filter_identified_events
from footfall.operators.ordered import with_lag_lead, with_running_sums
from footfall.operators.skew import lookup
from footfall.schedule import LAST_SEQUENCE_REBUILD
from footfall.scratch import materialize, resolve_storage_root, temporary_scratch
from footfall.sources.inputs import read_events
from footfall.sources.tables import BucketTable

_DEVICE_KEYS = ["device_id"]
_ORDER_COLUMNS = ["created_at", "id", "user_id"]
_VERSION_SCHEMA = """device_id string, version bigint, user_id string, valid_from timestamp,
              valid_to timestamp, last_seen_at timestamp, events bigint"""


def build_device_user_history(events: DataFrame) -> DataFrame:
    """Return one version per consecutive run of a device's distinct events with the same user."""
    deduplicated_df = materialize(
        events.select(*_DEVICE_KEYS, *_ORDER_COLUMNS).dropna().distinct()
    )
    lag_lead_df = with_lag_lead(
        deduplicated_df,
        _DEVICE_KEYS,
        _ORDER_COLUMNS,
        last_user=("user_id", -1),
        next_at=("created_at", 1),
    )
    change_flags_df = materialize(
        lag_lead_df.selectExpr("*", "int(NOT user_id <=> last_user) AS opens")
    )
    return (
        with_running_sums(
            change_flags_df, _DEVICE_KEYS, _ORDER_COLUMNS, version="opens"
        )
        .groupBy(*_DEVICE_KEYS, "version", "user_id")
        .agg(
            F.min("created_at").alias("valid_from"),
            F.expr("if(count(next_at) = count(*), max(next_at), NULL) AS valid_to"),
            F.max("created_at").alias("last_seen_at"),
            F.count("*").alias("events"),
        )
    )


def update_history(
    table: BucketTable, existing_events: DataFrame, new_events: DataFrame
) -> None:
    """Merge `new_events` into a history table built from `existing_events`.

    A late-arriving event can split and renumber versions, so affected devices are fully recomputed.
    """
    devices_df = materialize(
        filter_identified_events(new_events).select(*_DEVICE_KEYS).dropna().distinct()
    )
    if buckets := table.buckets_of(devices_df):
        rebuilt_df = build_device_user_history(
            lookup(
                existing_events.unionByName(new_events),
                devices_df,
                _DEVICE_KEYS,
                "left_semi",
            )
        )
        unchanged_df = lookup(
            table.read(buckets), devices_df, _DEVICE_KEYS, "left_anti"
        )
        table.rewrite(unchanged_df.unionByName(rebuilt_df), buckets)


def device_user_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    built_at: datetime = LAST_SEQUENCE_REBUILD,
) -> DataFrame:
    """Update the device user history table with events received at or after `built_at`.

    A new table is first initialized from the events received before that time.
    """
    path = f"{resolve_storage_root(spark, root)}/device_user_history"
    table = BucketTable(spark, path, StructType.fromDDL(_VERSION_SCHEMA), "device_id")
    table.create()
    events = read_events(spark, data_dir)
    is_existing = F.col("received_at") < built_at
    with temporary_scratch(spark):
        if table.is_unwritten():
            table.overwrite(build_device_user_history(events.filter(is_existing)))
        update_history(table, events.filter(is_existing), events.filter(~is_existing))
    return table.read()
