"""Data quality checks that return a small report, and validators that raise on failures."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from footfall.functions.times import on_days, utc_date
from footfall.operators.events import conform_to_schema
from footfall.operators.groups import union_all
from footfall.operators.pages import PAGINATION_KEYS
from footfall.schemas import EVENT_SCHEMA, FEED_COLUMNS, REQUIRED_FIELDS
from footfall.session import create_literal_df


class DataQualityError(Exception):
    """Raised when a data quality check fails."""


def build_fetched_batch_report(
    pages: DataFrame,
    resolved_pages: DataFrame,
    records: DataFrame,
    days: Collection[date],
    required_fields: Mapping[str, Collection[str]] = REQUIRED_FIELDS,
) -> DataFrame:
    """Report record counts, missing required fields and incomplete pagination per feed and day.

    `resolved_pages` is the output of `resolve_pagination` for `pages`, and `records` holds their
    records after `with_event_fields`. Feeds with no pages on one of `days` are also reported.
    """
    batch_keys = ["feed", "fetch_day"]
    spark = pages.sparkSession
    expected_df = create_literal_df(
        spark, product(required_fields, days), "feed string, fetch_day date"
    )
    required_for_feed = F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.lit(sorted(names)).cast("array<string>"))
            for feed, names in required_fields.items()
        )
    )
    combined_df = union_all(
        expected_df,
        pages.select(*PAGINATION_KEYS),
        resolved_pages.select(*batch_keys, "is_last"),
        records.select(*batch_keys, "record_no", "sent"),
    )
    present_fields = (
        F.when(F.bool_or(F.array_contains("sent", name)), name)
        for name in sorted(set().union(*required_fields.values()))
    )
    return (
        combined_df.groupBy(*batch_keys)
        .agg(
            F.count("record_no").alias("record_count"),
            F.array(*present_fields).alias("sent"),
            F.expr("count(DISTINCT source_id) - count_if(is_last) AS broken_walks"),
        )
        .filter(F.col("feed").isin(*required_fields))
        .select(
            *batch_keys,
            "record_count",
            F.array_join(F.array_except(required_for_feed, "sent"), ",").alias(
                "missing_columns"
            ),
            "broken_walks",
        )
        .selectExpr(
            "*",
            "record_count > 0 AND missing_columns = '' AND broken_walks = 0 AS passed",
        )
    )


def get_rejected_days(report: DataFrame, allow_empty: bool = False) -> dict[date, str]:
    """Map each failed day in a `build_fetched_batch_report` result to its failure reasons.

    `allow_empty` accepts a feed with no records, provided none of its pagination is incomplete.
    """
    failed_df = report.filter("NOT passed")
    if allow_empty:
        failed_df = failed_df.filter("record_count > 0 OR broken_walks > 0")
    reasons_by_day: dict[date, list[str]] = {}
    for batch in sorted(failed_df.collect()):
        reasons_by_day.setdefault(batch.fetch_day, []).append(
            f"{batch.feed}: {_describe_failure(batch)}"
        )
    return {day: "; ".join(reasons) for day, reasons in sorted(reasons_by_day.items())}


def _describe_failure(batch: Row) -> str:
    reasons = []
    if batch.record_count == 0:
        reasons.append("no records")
    elif batch.missing_columns:
        reasons.append(f"missing {batch.missing_columns}")
    if batch.broken_walks:
        reasons.append(f"{batch.broken_walks} broken walk(s)")
    return ", ".join(reasons)


def validate_fetched_day(report: DataFrame, day: date) -> None:
    """Raise unless both feeds passed on `day` in a `build_fetched_batch_report` result."""
    day_report = report.filter(F.col("fetch_day") == day)
    reason = (
        "nothing was fetched"
        if day_report.isEmpty()
        else get_rejected_days(day_report).get(day)
    )
    if reason:
        raise DataQualityError(f"{day} is refused: {reason}")


def build_landed_batch_report(
    feeds: Mapping[str, DataFrame], days: Sequence[date]
) -> DataFrame:
    """Report row counts and non-null counts per feed, day and required column.

    A batch passes if it is non-empty and its feed has all required columns, even all-null ones.
    A day passes if all its batches do. Pass the feeds with their original schemas.
    """
    report = union_all(
        *(_build_landed_feed_report(feed, df, days) for feed, df in feeds.items())
    )
    return report.selectExpr(
        "*", "bool_and(batch_ok) OVER (PARTITION BY date) AS day_ok"
    )


def _build_landed_feed_report(
    feed: str, df: DataFrame, days: Sequence[date]
) -> DataFrame:
    required_cols = FEED_COLUMNS[feed]
    missing_cols = [name for name in required_cols if name not in df.columns]
    counts_df = (
        conform_to_schema(df, EVENT_SCHEMA)
        .filter(on_days("created_at", days))
        .groupBy(utc_date().alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.count(name).alias(name) for name in required_cols),
        )
    )
    return (
        create_literal_df(df.sparkSession, zip(days), "date date")
        .join(counts_df, "date", "left")
        .fillna(0)
        .unpivot(
            ["date", "row_count"], list(required_cols), "column_name", "filled_count"
        )
        .select(
            F.lit(feed).alias("feed"),
            "date",
            "column_name",
            "row_count",
            "filled_count",
            (F.expr("row_count > 0") & F.lit(not missing_cols)).alias("batch_ok"),
        )
    )


def validate_landed_day(report: DataFrame, day: date) -> None:
    """Raise unless `day` passed in a `build_landed_batch_report` result."""
    passed_by_feed = dict(
        report.filter(F.col("date") == day).select("feed", "batch_ok").collect()
    )
    failed_feeds = [feed for feed in FEED_COLUMNS if not passed_by_feed.get(feed)]
    if failed_feeds:
        raise DataQualityError(
            f"{day} lacks rows or required columns in: {', '.join(failed_feeds)}"
        )


def build_constraint_report(
    df: DataFrame, table_name: str, key: str, required_cols: Sequence[str]
) -> DataFrame:
    """Count the rows and keys that violate a table's not-null and primary key constraints.

    Parquet enforces neither. All constraints are checked from a single aggregation by key.
    """
    key_counts_df = df.groupBy(F.col(key).alias("_key")).agg(
        F.count("*").alias("_rows"),
        *(
            F.expr(f"count_if({column} IS NULL) AS {column}")
            for column in required_cols
        ),
    )

    def build_check_sql(rule: str, column: str, violation_expr: str) -> str:
        return f"""struct('{rule}' AS rule, '{column}' AS column_name,
                          coalesce(sum({violation_expr}), 0) AS bad_rows,
                          count(_key) FILTER (WHERE {violation_expr} > 0) AS bad_keys)"""

    checks = [build_check_sql("not_null", column, column) for column in required_cols]
    checks.append(
        build_check_sql(
            "primary_key", key, "if(_rows > 1 AND _key IS NOT NULL, _rows, 0)"
        )
    )
    return key_counts_df.selectExpr(f"array({', '.join(checks)}) AS findings").select(
        F.lit(table_name).alias("table_name"), F.inline("findings")
    )


def validate_constraints(report: DataFrame) -> None:
    """Raise if a `build_constraint_report` result contains any violations."""
    violations = [
        f"{row.table_name}.{row.column_name} breaks {row.rule} in {row.bad_rows} row(s)"
        for row in report.filter("bad_rows > 0").collect()
    ]
    if violations:
        raise DataQualityError("; ".join(violations))


def profile_columns(df: DataFrame, table_name: str, schema: StructType) -> DataFrame:
    """Compute row, non-null and exact distinct counts for each column in `schema`."""
    schema_df = create_literal_df(
        df.sparkSession,
        [
            (table_name, field.name, n, not field.nullable)
            for n, field in enumerate(schema, start=1)
        ],
        "table_name string, column_name string, position int, required boolean",
    )
    # Compare timestamps as epoch microseconds: distinct ones can format identically in local time.
    value_cols = (
        (
            F.unix_micros(field.name)
            if field.dataType == TimestampType()
            else F.col(field.name)
        )
        for field in schema
    )
    counts_df = (
        df.select(
            F.posexplode(F.array(*(column.cast("string") for column in value_cols)))
        )
        .groupBy(F.expr("pos + 1 AS position"), F.expr("col AS value"))
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS filled_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    profile_df = schema_df.join(counts_df, "position", "left").fillna(0)
    return profile_df.select(
        *schema_df.columns, "row_count", "filled_count", "distinct_count"
    )
