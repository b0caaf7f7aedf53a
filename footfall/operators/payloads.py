"""Flattening of JSON payloads into rows or columns without a predefined schema."""

import json
from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import (
    ColumnOrName,
    as_column,
    lookup_first,
    let,
    unpack,
)
from footfall.functions.json_text import marked_values, parse_members, type_of_marked
from footfall.functions.query_string import campaign_tags
from footfall.operators.groups import union_all
from footfall.operators.skew import repartition_if_small
from footfall.operators.web import member_column, tag_rows, with_string_member
from footfall.schemas import EVENT_COLUMNS

# Possible values of `AddedColumn.origin`.
METADATA, TAG = "metadata", "tag"


class AddedColumn(NamedTuple):
    origin: str
    source_key: str
    column_name: str


def explode_json_members(
    df: DataFrame, json_col: ColumnOrName, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode valid JSON objects into one row per top-level member, keeping `passthrough_cols`.

    Adds `member`, its `value` as a string, `value_type` and a 0-based `member_no`. Duplicate keys
    yield one row with the last value. An empty object yields one row with a null `member`.
    """

    def reverse_members(members: Column) -> Column:
        return F.struct(
            F.reverse(F.map_keys(members)).alias("_names"),
            F.reverse(F.map_values(members)).alias("_values"),
            F.reverse(marked_values("_text")).alias("_marked"),
        )

    return (
        repartition_if_small(df)
        .select(*passthrough_cols, as_column(json_col).alias("_text"))
        .select(*passthrough_cols, unpack(parse_members("_text"), reverse_members))
        .filter("_names IS NOT NULL")
        .select("*", F.posexplode_outer("_names").alias("member_no", "member"))
        .filter("member IS NULL OR array_position(_names, member) > member_no")
        .select(
            *passthrough_cols,
            F.expr("coalesce(member_no, 0) AS member_no"),
            "member",
            F.get("_values", "member_no").alias("value"),
            type_of_marked(F.get("_marked", "member_no")).alias("value_type"),
        )
    )


def discover_columns(
    web_events: DataFrame, origins: Collection[str] = (METADATA, TAG)
) -> list[AddedColumn]:
    """Infer a column for each distinct metadata key and/or campaign tag in `web_events`."""
    keys_by_origin = {
        METADATA: repartition_if_small(web_events).select(
            F.explode(F.map_keys(parse_members("metadata")))
        ),
        TAG: tag_rows(web_events).select("tag"),
    }
    key_dfs = (
        keys_by_origin[origin].select(F.lit(origin), "*").toDF("origin", "key")
        for origin in origins
    )
    distinct_keys = sorted(union_all(*key_dfs).distinct().collect())
    tag_names = {key for origin, key in distinct_keys if origin == TAG}
    return with_distinct_names(
        [
            AddedColumn(
                origin, key, key if origin == TAG else member_column(key, tag_names)
            )
            for origin, key in distinct_keys
        ]
    )


def with_distinct_names(columns: Sequence[AddedColumn]) -> list[AddedColumn]:
    """Make column names case-insensitively unique, as Spark requires.

    Colliding names get a numeric suffix that does not conflict with any other column's name.
    """
    reserved_names = {column.column_name.casefold() for column in columns}
    used_names, resolved_cols = set(EVENT_COLUMNS), []
    for column in sorted(columns, key=lambda column: not column.column_name.islower()):
        name = column.column_name
        if name.casefold() in used_names:
            candidates = (f"{column.column_name}_{n}" for n in count(2))
            available = (
                candidate
                for candidate in candidates
                if candidate.casefold() not in used_names
            )
            name = next(
                candidate
                for candidate in available
                if candidate.casefold() not in reserved_names
            )
        used_names.add(name.casefold())
        resolved_cols.append(column._replace(column_name=name))
    return sorted(resolved_cols)


def widen_events(web_events: DataFrame, added_cols: Sequence[AddedColumn]) -> DataFrame:
    """Return the twelve event columns followed by `added_cols`, with nested values as JSON."""
    keys_by_origin: dict[str, list[str]] = {METADATA: [], TAG: []}
    select_exprs = []
    for column in added_cols:
        select_exprs.append(
            f"_{column.origin}_values[{len(keys_by_origin[column.origin])}]"
        )
        keys_by_origin[column.origin].append(column.source_key)

    # Extract one array of values per origin to keep the query plan small for any column count.
    def extract_values(origin: str, pairs: Column, key_field: str) -> Column:
        source_keys = F.from_json(
            F.lit(json.dumps(keys_by_origin[origin])), "array<string>"
        )

        def lookup_values(kv_arrays: Column) -> Column:
            return F.transform(
                source_keys, lambda key: lookup_first(kv_arrays[0], kv_arrays[1], key)
            )

        def build_values_struct(entries: Column) -> Column:
            values = let(F.array(entries[key_field], entries["value"]), lookup_values)
            return F.struct(values.alias(f"_{origin}_values"))

        return unpack(pairs, build_values_struct)

    wide_df = repartition_if_small(web_events)
    if keys_by_origin[METADATA]:
        reversed_entries = F.reverse(F.map_entries(parse_members("metadata")))
        wide_df = wide_df.select("*", extract_values(METADATA, reversed_entries, "key"))
    if keys_by_origin[TAG]:
        wide_df = with_string_member(wide_df, "page_search")
        wide_df = wide_df.select(
            "*", extract_values(TAG, campaign_tags("page_search"), "param")
        )
    return wide_df.selectExpr(*EVENT_COLUMNS, *select_exprs).toDF(
        *EVENT_COLUMNS, *(column.column_name for column in added_cols)
    )
