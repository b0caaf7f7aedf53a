"""Pagination resolution and record extraction for fetched API pages.

A pagination chain is the sequence of requests for one source, feed and day. The raw data also
contains failed responses, duplicate responses and orphaned pages that no cursor points to.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from footfall.functions.columns import evaluated_once
from footfall.functions.json_text import quote_strings, unpack_object
from footfall.operators.chains import traverse_chains
from footfall.operators.groups import first_per_key
from footfall.operators.skew import lookup, repartition_if_small
from footfall.scratch import materialize

PAGINATION_KEYS = ("source_id", "feed", "fetch_day")

# Keep records as JSON strings so a malformed one can't invalidate its page and is preserved as is.
PAGE_BODY_SCHEMA = StructType(
    [
        StructField("records", ArrayType(StringType())),
        StructField("offset", StringType()),
    ]
)


def select_pages(
    pages: DataFrame, feeds: Collection[str] | None, days: Collection[date] | None
) -> DataFrame:
    """Filter pages by feed and fetch day; `None` disables the corresponding filter."""
    if feeds is not None:
        pages = pages.filter(F.col("feed").isin(*feeds))
    if days is not None:
        pages = pages.filter(F.col("fetch_day").isin(*days))
    return pages


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add `records` and `offset` parsed from the body. `records` is null for invalid pages."""
    body = unpack_object("body", PAGE_BODY_SCHEMA).alias("_elements", "offset")
    # A string containing a serialized record must not be parsed as one. Few pages need this check.
    may_be_double_encoded = F.col("body").contains("fields\\") | F.col("body").contains(
        "createdTime\\"
    )
    requoted = F.when(
        may_be_double_encoded, quote_strings("_elements", "body", "records")
    )
    records = evaluated_once(F.coalesce(requoted, "_elements").alias("records"))
    return (
        repartition_if_small(pages)
        .select("*", body)
        .select(*pages.columns, records, "offset")
    )


def resolve_pagination(pages: DataFrame) -> DataFrame:
    """Return each chain's reachable pages, with `page_no`, `record_count` and `next_cursor`.

    Keeps the latest valid response per request. `is_last` flags a page with no next cursor;
    incomplete chains have no such page. Response bodies are never shuffled here.
    """
    return _walk(_get_valid_responses(pages).drop("records"))


def _get_valid_responses(pages: DataFrame) -> DataFrame:
    return (
        with_parsed_body(pages)
        .filter("records IS NOT NULL")
        .selectExpr(
            *PAGINATION_KEYS,
            "page_id",
            "request_offset AS cursor",
            "nullif(offset, '') AS next_cursor",
            "size(records) AS record_count",
            "records",
        )
    )


def _walk(responses: DataFrame) -> DataFrame:
    latest_responses = first_per_key(
        responses, [*PAGINATION_KEYS, "cursor"], [F.bitwise_not("page_id")]
    )
    resolved_pages = traverse_chains(latest_responses, PAGINATION_KEYS).selectExpr(
        "page_id",
        *PAGINATION_KEYS,
        "int(step) AS page_no",
        "record_count",
        "next_cursor",
    )
    return materialize(resolved_pages).withColumn("is_last", F.isnull("next_cursor"))


def with_completeness(resolved_pages: DataFrame) -> DataFrame:
    """Replace `next_cursor` and `is_last` with `complete`, true if the chain has a last page."""
    last_pages = resolved_pages.filter("is_last").selectExpr(
        *PAGINATION_KEYS, "is_last AS complete"
    )
    pages = resolved_pages.drop("next_cursor", "is_last")
    flagged_pages = lookup(pages, last_pages, PAGINATION_KEYS, "left").fillna(
        False, "complete"
    )
    return flagged_pages.select(*pages.columns, "complete")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with its raw JSON and 1-based `record_no`."""
    return (
        with_parsed_body(pages)
        .select(
            "page_id",
            "feed",
            "fetch_day",
            F.posexplode("records").alias("index", "record"),
        )
        .selectExpr("page_id", "index + 1 AS record_no", "feed", "fetch_day", "record")
    )


def parse_paginated_records(
    pages: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved pages and their transformed records, parsing each body only once.

    Combines `resolve_pagination` and `explode_page_records`. `transform` must preserve its input
    columns, but may drop `record`. The few duplicate or orphaned pages are filtered out afterwards.
    """
    responses = _get_valid_responses(pages)
    page_cols = responses.drop("records").columns
    exploded = responses.select(
        *page_cols, F.posexplode_outer("records").alias("index", "record")
    )
    transformed = materialize(
        transform(exploded.selectExpr(*page_cols, "index + 1 AS record_no", "record"))
    )
    valid_pages = transformed.filter("coalesce(record_no, 1) = 1").select(*page_cols)
    resolved_pages = _walk(valid_pages)
    excluded_pages = valid_pages.select("page_id").join(
        resolved_pages, "page_id", "left_anti"
    )
    records = transformed.filter("record_no IS NOT NULL").join(
        excluded_pages, "page_id", "left_anti"
    )
    return resolved_pages, records.drop(
        "source_id", "cursor", "next_cursor", "record_count"
    )
