"""API fetch health and refetch planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.groups import first_per_key, union_all
from footfall.operators.pages import (
    PAGINATION_KEYS,
    resolve_pagination,
    with_parsed_body,
)
from footfall.sources.inputs import read_pages


def api_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per feed and day as `walked`, `failed`, `superseded` or `unreached`.

    `walked` pages are in the pagination chain. `unreached` pages are valid responses that the
    chain never reaches, for example after pagination is interrupted.
    """
    pages = read_pages(spark, data_dir)
    batch_keys = ["feed", "fetch_day"]
    successful_request = F.when(
        F.isnotnull("records"), F.struct("source_id", "request_offset")
    )
    response_counts = (
        with_parsed_body(pages)
        .groupBy(*batch_keys)
        .agg(
            F.count("*").alias("responses"),
            F.count("records").alias("usable"),
            F.count_distinct(successful_request).alias("answered"),
        )
    )
    page_counts = (
        resolve_pagination(pages).groupBy(*batch_keys).agg(F.count("*").alias("walked"))
    )
    return (
        response_counts.join(page_counts, batch_keys, "left")
        .fillna(0)
        .selectExpr(
            *batch_keys,
            "responses",
            "walked",
            "responses - usable AS failed",
            "usable - answered AS superseded",
            "answered - walked AS unreached",
        )
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete pagination chains with their page and record counts and resume cursor.

    `resume_offset` is null if the first request never received a valid response.
    """
    pages = read_pages(spark, data_dir)
    initial_state = pages.selectExpr(
        *PAGINATION_KEYS, "0 AS page_no", "0 AS record_count", "false AS is_last"
    )
    last_pages = first_per_key(
        union_all(initial_state.distinct(), resolve_pagination(pages)),
        PAGINATION_KEYS,
        [F.negative("page_no")],
        records_read=F.sum("record_count"),
    )
    return last_pages.filter("NOT is_last").selectExpr(
        *PAGINATION_KEYS,
        "page_no AS pages_read",
        "records_read",
        "next_cursor AS resume_offset",
    )
