"""Convert schemaless API records to typed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluated_once, quoted, unpack
from footfall.functions.json_text import (
    compact,
    marked_values,
    parse_members_at,
    type_of_marked,
)
from footfall.functions.times import parse_instant, utc_date
from footfall.schemas import EVENT_COLUMNS, JSON_COLUMNS

PAYLOAD_COLUMNS = tuple(JSON_COLUMNS.values())


def _fields() -> Column:
    return parse_members_at("record", "fields")


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Return one row per record field, with its original `name`, `value` and `value_type`."""
    members = F.arrays_zip(
        F.map_entries(_fields()).alias("entry"),
        marked_values("record", "fields").alias("marked"),
    )
    passthrough_cols = [name for name in records.columns if name != "record"]
    return records.select(*passthrough_cols, F.inline(members)).select(
        *passthrough_cols,
        F.col("entry.key").alias("name"),
        F.col("entry.value").alias("value"),
        type_of_marked(F.col("marked")).alias("value_type"),
    )


def with_event_fields(
    records: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add the lowercase `columns` as strings, matching record field names case-insensitively.

    Other fields are dropped and missing ones are null. `sent` lists the lowercased names of all
    fields in the record, including those with null values.
    """

    def normalize_fields(fields: Column) -> Column:
        return F.struct(
            F.transform(F.map_keys(fields), lambda name: F.lower(name)).alias("sent"),
            F.map_values(fields).alias("_values"),
        )

    field_exprs = (
        f"get(_values, int(array_position(sent, _wanted[{index}])) - 1) AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    requested_names = F.lit(list(columns)).alias("_wanted")
    unpacked_df = records.select(
        "*", requested_names, unpack(_fields(), normalize_fields)
    )
    return unpacked_df.selectExpr(*records.columns, *field_exprs, "sent")


def convert_records(
    records: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    json_columns: Sequence[str] = PAYLOAD_COLUMNS,
) -> DataFrame:
    """Parse `columns`, which must include `created_at`, and validate each record for landing.

    `reason` is null for a valid record. Otherwise it is the first of `missing_time`,
    `bad_time`, `outside_day` and `bad_json` that applies, and the row keeps its original
    `record` and `created_at_text`.
    """
    raw_json_cols = {name: f"_json_{index}" for index, name in enumerate(json_columns)}
    parsed_cols = evaluated_once(
        parse_instant("created_at_text").alias("created_at"),
        *(compact(raw).alias(name) for name, raw in raw_json_cols.items()),
    )
    malformed_conditions = [
        f"{raw} IS NOT NULL AND {quoted(name)} IS NULL"
        for name, raw in raw_json_cols.items()
    ]
    reason = (
        F.when(F.isnull("created_at_text"), "missing_time")
        .when(F.isnull("created_at"), "bad_time")
        .when(utc_date() != F.col("fetch_day"), "outside_day")
        .when(F.expr(" OR ".join(malformed_conditions) or "false"), "bad_json")
    )
    diagnostic_cols = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("record", "created_at_text")
    }
    return (
        with_event_fields(records, columns)
        .withColumnsRenamed({"created_at": "created_at_text"} | raw_json_cols)
        .select("*", parsed_cols)
        .withColumn("reason", reason)
        .withColumns(diagnostic_cols)
        .select(
            *records.columns, *map(quoted, columns), "sent", "created_at_text", "reason"
        )
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Parse the event columns of rejected records on a best-effort basis.

    An unparseable timestamp falls back to the time the API stored the record (`time_replaced`),
    and malformed JSON becomes null (`json_cleared`). Records with an id and a timestamp are
    flagged as `recovered`.
    """
    event_time = parse_instant("created_at")
    stored_time = parse_instant(
        F.from_json("record", "createdTime string")["createdTime"]
    )
    malformed_conditions = [
        F.isnotnull(name) & F.isnull(compact(name)) for name in PAYLOAD_COLUMNS
    ]
    repaired_cols = {name: compact(name) for name in PAYLOAD_COLUMNS} | {
        "created_at": F.coalesce(event_time, stored_time),
        "time_replaced": F.isnull(event_time) & F.isnotnull(stored_time),
        "json_cleared": F.greatest(*malformed_conditions),
    }
    repaired_df = with_event_fields(records).drop("sent").withColumns(repaired_cols)
    return repaired_df.withColumn(
        "recovered", F.isnotnull("id") & F.isnotnull("created_at")
    )
