"""Data quality audits and warehouse reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import channel
from footfall.functions.times import between_days, is_midnight, utc_date
from footfall.operators.events import count_by_day, get_latest_versions
from footfall.operators.groups import union_all
from footfall.operators.quality import (
    build_constraint_report,
    build_landed_batch_report,
)
from footfall.operators.skew import lookup, repartition_if_small
from footfall.operators.web import find_tagged_visits
from footfall.schedule import FIRST_LANDED_DAY, LAST_LANDED_DAY, day_range
from footfall.schemas import (
    APP,
    APP_ONLY_COLUMNS,
    ATTRIBUTION_SCHEMA,
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    STORED_METRICS_SCHEMA,
    WEB,
    required_columns,
)
from footfall.scratch import materialize, resolve_storage_root
from footfall.session import create_literal_df
from footfall.sources.inputs import (
    read_events,
    read_feeds_with_inferred_schema,
    read_input,
    read_web,
)

BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def check_landed_batches(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Check that each feed has rows and its required columns on every scheduled day.

    Use `validate_landed_day` to enforce these checks.
    """
    return build_landed_batch_report(
        read_feeds_with_inferred_schema(spark, data_dir), day_range(first_day, last_day)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and primary-key violations in the incoming events and the stored tables.

    Use `validate_constraints` to enforce these checks.
    """
    events = read_events(spark, data_dir)
    attribution = read_input(spark, data_dir, "stored_attribution")
    metrics = read_input(spark, data_dir, "stored_metrics")
    return union_all(
        build_constraint_report(events, "event", "id", required_columns(EVENT_SCHEMA)),
        build_constraint_report(
            attribution, "attribution", "user_id", required_columns(ATTRIBUTION_SCHEMA)
        ),
        build_constraint_report(
            metrics,
            "event_metrics",
            "metric_date",
            required_columns(STORED_METRICS_SCHEMA),
        ),
    )


def day_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events at exactly midnight, which a day filter with an exclusive lower bound misses."""
    lost_user_id = F.when(is_midnight("created_at"), F.col("user_id"))
    return (
        read_events(spark, data_dir)
        .groupBy("feed", utc_date().alias("date"))
        .agg(
            F.count("*").alias("day_rows"),
            F.count_if(~is_midnight("created_at")).alias("strict_rows"),
            F.count_if(is_midnight("created_at")).alias("lost_rows"),
            F.count_distinct(lost_user_id).alias("lost_users"),
        )
    )


def channel_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose derived channel in the daily counts differs from their source feed."""
    non_null_columns = (F.when(F.isnotnull(name), name) for name in APP_ONLY_COLUMNS)
    return (
        read_events(spark, data_dir)
        .select(
            "id",
            "created_at",
            "feed",
            channel().alias("channel"),
            F.concat_ws(",", *non_null_columns).alias("filled_columns"),
        )
        .filter("channel <> feed")
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and corrected events, keeping the last received version per id.

    Nearly all ids are unique, so duplicate ids are found first and only their rows are compared.
    """
    events = read_events(spark, data_dir).drop("feed")
    duplicate_ids = materialize(
        events.groupBy("id").count().filter("count > 1").select("id")
    )
    unique_events = lookup(events, duplicate_ids, ["id"], "left_anti").selectExpr(
        "*", "1L AS copies"
    )
    return unique_events.unionByName(
        get_latest_versions(lookup(events, duplicate_ids, ["id"], "left_semi"))
    )


def compare_ids(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each (date, id) pair as `missing`, `extra`, `changed` or `equal`.

    Versions are compared by SHA-256 digest to avoid shuffling payloads.
    """

    def hash_events(events: DataFrame, is_stored: bool) -> DataFrame:
        content = F.struct(F.unix_micros("created_at"), *EVENT_COLUMNS[2:])
        return repartition_if_small(events).select(
            utc_date().alias("date"),
            "id",
            F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"),
            F.lit(is_stored).alias("is_stored"),
        )

    return (
        hash_events(landed, is_stored=False)
        .union(hash_events(stored, is_stored=True))
        .groupBy("date", "id", "digest")
        .agg(
            F.expr("count_if(NOT is_stored) AS landed"),
            F.count_if("is_stored").alias("stored"),
        )
        .groupBy("date", "id")
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("stored").alias("stored_rows"),
            F.expr("""CASE WHEN sum(stored) = 0 THEN 'missing'
                        WHEN sum(landed) = 0 THEN 'extra'
                        WHEN bool_and(landed > 0 AND stored > 0) THEN 'equal'
                        ELSE 'changed' END AS class"""),
        )
    )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile the stored event table against the landed batches by day.

    Mismatched ids are written to `reconciliation` under the storage root.
    """
    stored = read_input(spark, data_dir, "stored_events")
    comparison = materialize(compare_ids(read_events(spark, data_dir), stored))
    differences = comparison.filter("class <> 'equal'").select("date", "id", "class")
    differences.write.mode("overwrite").parquet(
        f"{resolve_storage_root(spark, root)}/reconciliation"
    )
    return comparison.groupBy("date").agg(
        F.sum("landed_rows").alias("landed_rows"),
        F.sum("stored_rows").alias("stored_rows"),
        *(
            F.count_if(F.col("class") == name).alias(f"{name}_ids")
            for name in ("missing", "extra", "equal", "changed")
        ),
    )


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily metrics against counts recomputed from the stored event table.

    `status` is the first match among `missing`, `repeated`, `no_events`, `equal`, `swapped`
    (correct counts with the app and web labels reversed) and `outdated`.
    """
    recomputed = count_by_day(read_input(spark, data_dir, "stored_events"))
    stored = (
        read_input(spark, data_dir, "stored_metrics")
        .groupBy(F.col("metric_date").alias("date"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("nb_app_events").alias("stored_app"),
            F.sum("nb_web_events").alias("stored_web"),
        )
    )
    status = """CASE WHEN stored_rows = 0 THEN 'missing'
                     WHEN stored_rows > 1 THEN 'repeated'
                     WHEN nb_app_events + nb_web_events = 0 THEN 'no_events'
                     WHEN stored_app = nb_app_events AND stored_web = nb_web_events THEN 'equal'
                     WHEN stored_app = nb_web_events AND stored_web = nb_app_events THEN 'swapped'
                     ELSE 'outdated' END"""
    return (
        recomputed.join(stored, "date", "full")
        .fillna(0)
        .withColumn("status", F.expr(status))
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Flag daily app, web or tagged row counts under half or over twice the prior 7-day median."""
    events = read_events(spark, data_dir).selectExpr("feed AS series", "created_at")
    tagged = find_tagged_visits(read_web(spark, data_dir)).selectExpr(
        "'tagged'", "created_at"
    )
    counts = (
        events.union(tagged)
        .filter(between_days("created_at", first_day, last_day))
        .groupBy("series", utc_date().alias("date"))
        .agg(F.count("*").alias("row_count"))
    )
    days = day_range(first_day, last_day)
    calendar = create_literal_df(
        spark,
        [(series, day) for series in (APP, WEB, "tagged") for day in days],
        "series string, date date",
    )
    baseline_window = (
        Window.partitionBy("series").orderBy("date").rowsBetween(-BASELINE_DAYS, -1)
    )
    median = F.get(F.sort_array("past"), BASELINE_DAYS // 2)
    status = f"""CASE WHEN baseline IS NULL THEN 'unknown'
                      WHEN {ANOMALY_FACTOR} * row_count < baseline THEN 'low'
                      WHEN row_count > {ANOMALY_FACTOR} * baseline THEN 'high'
                      ELSE 'normal' END"""
    return (
        calendar.join(counts, ["series", "date"], "left")
        .fillna(0, "row_count")
        .withColumn("past", F.collect_list("row_count").over(baseline_window))
        .withColumn("baseline", F.when(F.size("past") == BASELINE_DAYS, median))
        .withColumn("status", F.expr(status))
        .drop("past")
    )
