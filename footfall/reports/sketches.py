"""Approximate aggregations using bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.times import on_days, utc_date, week_start
from footfall.operators.events import filter_identified_events
from footfall.operators.web import find_tagged_visits, tag_values
from footfall.scratch import materialize, resolve_storage_root
from footfall.sources.inputs import read_events, read_web
from footfall.sources.tables import Table

# HyperLogLog sketches with 2**n registers have a standard error of 1.04 / sqrt(2**n).
USER_SKETCH_BITS = 14
# Overlap combines three estimates by inclusion-exclusion, so it needs higher precision.
AUDIENCE_SKETCH_BITS = 17
USER_SUMMARY_SCHEMA = "feed string, date date, events bigint, users binary"

# A major source accounts for at least 1/N of the rows, so there are at most N major sources.
MAJOR_SOURCE_RATIO = 200

# The target is values in at least 1% of a tag's rows. The threshold is slightly lower to allow for
# sketch error, which stays under 0.05% of the rows with this many counters.
DOMINANT_SHARE = 0.009
VALUE_COUNTERS = 10_000

# Number of intermediate groups used to merge per-task sketches before the final merge.
MERGE_GROUPS = 16


def summarize_users(events: DataFrame) -> DataFrame:
    """Count identified `events` and build a mergeable HLL sketch of `users` per feed and day."""
    # Hash ids first: the sketch ignores empty strings, but an empty user id counts as a user.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS)
    return (
        filter_identified_events(events)
        .groupBy("feed", utc_date().alias("date"))
        .agg(F.count("*").alias("events"), sketch.alias("users"))
    )


def roll_up_users(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries by day, week and total, for each feed and for `all`."""
    periods = F.map_from_arrays(
        F.lit(["day", "week", "total"]),
        F.array("date", week_start("date"), F.lit(None)),
    )
    return (
        summaries.withColumn("feed", F.explode(F.array("feed", F.lit("all"))))
        .select("*", F.explode(periods).alias("period", "opens_on"))
        .groupBy("feed", "period", "opens_on")
        .agg(
            F.coalesce("opens_on", F.min("date")).alias("period_start"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
        .drop("opens_on")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date | None = None
) -> DataFrame:
    """Estimate distinct users per day, week and overall from persisted daily sketches.

    If `day` is given, read only that day's events and overwrite only its sketches.
    """
    path = f"{resolve_storage_root(spark, root)}/user_summaries"
    summaries = Table(spark, path, StructType.fromDDL(USER_SUMMARY_SCHEMA), "date")
    summaries.create()
    events = read_events(spark, data_dir)
    if day is None:
        summaries.overwrite(summarize_users(events))
    else:
        summaries.replace_days(
            summarize_users(events.filter(on_days("created_at", [day]))), [day]
        )
    return roll_up_users(summaries.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device union and intersection sizes for each pair of major campaign sources.

    The self-join is limited to major sources, of which there are at most `MAJOR_SOURCE_RATIO`.
    """
    visits = find_tagged_visits(read_web(spark, data_dir))
    source_devices = materialize(visits.select("utm_source", "device_id").dropna())
    is_major = F.col("count") * MAJOR_SOURCE_RATIO >= source_devices.count()
    major_sources = source_devices.groupBy("utm_source").count().filter(is_major)
    audiences = materialize(
        source_devices.join(F.broadcast(major_sources), "utm_source", "left_semi")
        .groupBy("utm_source")
        .agg(
            F.hll_sketch_agg(F.xxhash64("device_id"), AUDIENCE_SKETCH_BITS).alias(
                "sketch"
            )
        )
        .withColumn("devices", F.hll_sketch_estimate("sketch"))
        .withColumn("number", F.row_number().over(Window.orderBy("utm_source")))
    )
    exploded_audiences = audiences.filter("number > 1").withColumn(
        "number", F.expr("explode(sequence(1, number - 1))")
    )
    return (
        audiences.alias("a")
        .join(exploded_audiences.alias("b"), "number")
        .selectExpr(
            "a.utm_source AS source_a",
            "b.utm_source AS source_b",
            "hll_sketch_estimate(hll_union(a.sketch, b.sketch)) AS either_devices",
            "a.devices + b.devices AS summed",
        )
        .selectExpr(
            "* EXCEPT (summed)",
            "least(greatest(summed - either_devices, 0), either_devices) AS both_devices",
        )
    )


def approx_top_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each campaign tag's most frequent values with a frequent-items sketch.

    The sketch avoids shuffling the long tail of search terms.
    """
    top_k = int(1 / DOMINANT_SHARE) + 1
    return (
        tag_values(read_web(spark, data_dir))
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("tag", "merge_group")
        .agg(
            F.count("*").alias("values"),
            F.expr(f"approx_top_k_accumulate(value, {VALUE_COUNTERS}) AS sketch"),
        )
        .groupBy("tag")
        .agg(
            F.sum("values").alias("tag_rows"),
            F.expr(f"approx_top_k_combine(sketch, {VALUE_COUNTERS}) AS sketch"),
        )
        .selectExpr(
            "tag",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, row_count)",
            "tag_rows",
        )
        .filter(f"row_count >= {DOMINANT_SHARE} * tag_rows")
    )
