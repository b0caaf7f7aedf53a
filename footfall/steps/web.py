"""Steps that transform landed web batches into rows of the attribution table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import NON_SLUG_CHAR_PATTERN
from footfall.functions.query_string import (
    mentions_tag,
    parameters,
    percent_decode,
    param_raw_value,
    pieces,
    extract_tag_params,
)
from footfall.operators.attribution import first_touches, filter_unattributed_touches
from footfall.operators.events import filter_identified_events
from footfall.operators.payloads import (
    METADATA,
    TAG,
    discover_columns,
    widen_events,
    with_distinct_names,
)
from footfall.operators.skew import repartition_if_small
from footfall.operators.web import (
    find_tagged_visits,
    with_metadata,
    with_string_member,
    with_tags,
)
from footfall.schemas import EVENT_COLUMNS, TAGS
from footfall.sources.inputs import read_input, read_web


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_web(spark, data_dir)).select("id", "metadata")


def _read_query_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_string_member(_metadata(spark, data_dir), "page_search").drop(
        "metadata"
    )


def _select_discovered_columns(
    spark: SparkSession, data_dir: str, origin: str
) -> DataFrame:
    """Select each web event's ID and the columns discovered from `origin`.

    Column names are sanitized so they need no quoting in SQL. Tags are always included in
    discovery, because a metadata field whose name collides with a tag gets a prefix.
    """
    web = read_web(spark, data_dir)
    sanitized_columns = [
        column._replace(
            column_name=re.sub(NON_SLUG_CHAR_PATTERN, "_", column.column_name) or "_"
        )
        for column in discover_columns(web, {origin, TAG})
        if column.origin == origin
    ]
    return widen_events(web, with_distinct_names(sanitized_columns)).drop(
        *EVENT_COLUMNS[1:]
    )


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web event's standard metadata fields into columns."""
    return with_metadata(_metadata(spark, data_dir)).drop("metadata")


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten web event metadata into one column per field found in the data."""
    return _select_discovered_columns(spark, data_dir, METADATA)


def detect_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the web events whose query string may contain campaign tags."""
    return _read_query_strings(spark, data_dir).withColumn(
        "mentions_tag", mentions_tag("page_search")
    )


def decode_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw parameter value with its decoded form and occurrence count."""
    return (
        _read_query_strings(spark, data_dir)
        .select(F.explode(pieces("page_search")).alias("piece"))
        .groupBy(param_raw_value("piece").alias("raw_value"))
        .agg(F.count("*").alias("occurrences"))
        .withColumn("value", percent_decode("raw_value"))
    )


def utm_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query parameters that are campaign tags, including duplicates."""
    tags = F.inline(parameters(extract_tag_params("page_search")))
    return _read_query_strings(spark, data_dir).select("id", tags).drop("position")


def first_param_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first value of each query parameter per web event."""
    query_strings = _read_query_strings(spark, data_dir)
    params = query_strings.select("id", F.inline(parameters(pieces("page_search"))))
    return params.filter("is_first").select("id", "param", "value")


def pivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each web event's campaign tags into one column per tag found in the data."""
    return _select_discovered_columns(spark, data_dir, TAG)


def attach_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six campaign tags for each web event; all are null for untagged events."""
    return with_tags(with_metadata(_metadata(spark, data_dir), ["page_search"])).select(
        "id", *TAGS
    )


def tagged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web events that have at least one of the six campaign tags."""
    visits = find_tagged_visits(read_web(spark, data_dir))
    return visits.select("id", "created_at", "user_id", *TAGS)


def attribution_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all visits eligible for attribution onto the attribution table's columns."""
    visits = filter_identified_events(tagged_visits(spark, data_dir))
    return visits.selectExpr("user_id", "created_at AS visited_at", *TAGS)


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first touches of users with no stored attribution on an earlier day."""
    touches = first_touches(tagged_visits(spark, data_dir))
    return filter_unattributed_touches(
        touches, read_input(spark, data_dir, "stored_attribution")
    )
