"""Event validation, deduplication and daily counts for the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.functions.columns import ColumnOrName, nulls_last, quoted
from footfall.functions.events import channel, has_type
from footfall.functions.times import latest_first, utc_date
from footfall.operators.groups import first_per_key
from footfall.schemas import (
    APP,
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    WEB,
    required_columns,
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match `schema`.

    Columns missing from `df` are filled with their declared default, or null.
    """
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> ColumnOrName:
        name = quoted(field.name)
        if input_types.get(field.name) == field.dataType:
            return name
        value = (
            F.col(name)
            if field.name in input_types
            else F.lit(field.metadata.get("default"))
        )
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `user_id`."""
    return events.filter("user_id IS NOT NULL")


def filter_user_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null `user_id`."""
    return filter_identified_events(events).filter(has_type("purchase"))


def split_valid_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into valid and rejected rows, with a `reason` listing null required columns."""
    required = required_columns(EVENT_SCHEMA)
    missing_cols_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in required
    )
    is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required))
    reason = F.expr(f"'missing ' || concat_ws(', ', {missing_cols_sql})")
    return events.filter(is_valid), events.filter(~is_valid).withColumn(
        "reason", reason
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest delivery and adding the delivery count as `copies`.

    Ties on `received_at` are broken by the other event columns, nulls last.
    """
    order = [latest_first("received_at"), *nulls_last(*EVENT_COLUMNS[1:])]
    return first_per_key(
        deliveries.select(*DELIVERY_SCHEMA.names), ["id"], order, copies=F.count("*")
    )


def with_merge_action(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Label each source event with the `action` an upsert into `target_df` would perform.

    Source ids must be unique. The action is `unchanged` only if the id matches exactly one target
    row and all columns are equal; otherwise it is `inserted` or `updated`.
    """
    row_struct = F.struct(*EVENT_COLUMNS)
    target_by_id = target_df.groupBy("id").agg(
        F.count("*").alias("stored_rows"), F.any_value(row_struct).alias("stored_row")
    )
    action = (
        F.when(F.isnull("stored_rows"), "inserted")
        .when(
            F.expr("stored_rows = 1") & (F.col("stored_row") == row_struct), "unchanged"
        )
        .otherwise("updated")
    )
    return source_df.join(target_by_id, "id", "left").select(
        *EVENT_COLUMNS, action.alias("action")
    )


def count_by_day(events: DataFrame, swap_labels: bool = False) -> DataFrame:
    """Count app and web events per UTC day, omitting empty days. Supports streaming input.

    Legacy dashboards have the app and web labels swapped; set `swap_labels` to match them.
    """
    app_channel, web_channel = (WEB, APP) if swap_labels else (APP, WEB)
    return events.groupBy(utc_date().alias("date")).agg(
        F.count_if(channel() == app_channel).alias("nb_app_events"),
        F.count_if(channel() == web_channel).alias("nb_web_events"),
    )
