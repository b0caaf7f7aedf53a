"""Campaign performance reports: acquisition, landing pages, conversion and retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.columns import nulls_last
from footfall.functions.events import has_type, payload
from footfall.functions.json_text import unpack_members, unpack_object
from footfall.functions.times import (
    mean_seconds,
    to_micros,
    micros_between,
    utc_date,
    week_start,
)
from footfall.operators.events import filter_identified_events, filter_user_purchases
from footfall.operators.groups import union_all
from footfall.operators.sessions import build_activity_spans, merge_spans
from footfall.operators.skew import lookup
from footfall.operators.web import find_tagged_visits, parse_web
from footfall.reports.attribution import first_touch_history
from footfall.schemas import TAGS
from footfall.scratch import materialize
from footfall.sources.inputs import read_app, read_events, read_web

_URL_HOST_PATTERN = r"(?i)^https?://([a-z0-9.-]+)"


def _parse_integer(column: str) -> Column:
    """Parse an amount sent as a number or string, returning null unless it is a plain integer."""
    return F.when(
        F.col(column).rlike(r"^-?[0-9]{1,12}\z"), F.col(column).try_cast("long")
    )


def extract_purchase_amounts(events: DataFrame) -> DataFrame:
    """Return `user_id`, `created_at` and the amount in `cents` for identified users' purchases."""
    amount = unpack_members(payload(), {"cents": "amount_cents"})
    purchases = filter_user_purchases(events).select("user_id", "created_at", amount)
    return purchases.withColumn("cents", _parse_integer("cents"))


def campaign_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly attributed users per day and campaign, with daily shares and running totals."""
    utm_cols = ["utm_source", "utm_medium", "utm_campaign"]
    acquisitions = materialize(
        first_touch_history(spark, data_dir)
        .groupBy(utc_date("visited_at").alias("date"), *utm_cols)
        .agg(F.count("*").alias("new_users"))
    )
    daily_totals = acquisitions.groupBy("date").agg(
        F.sum("new_users").alias("day_users")
    )
    return lookup(acquisitions, daily_totals, ["date"]).select(
        *acquisitions.columns,
        F.expr("new_users / day_users AS share_of_day"),
        F.sum("new_users")
        .over(Window.partitionBy(*utm_cols).orderBy("date"))
        .alias("total_users"),
    )


def campaign_conversion(
    spark: SparkSession, data_dir: str, window_days: int = 14
) -> DataFrame:
    """Report purchases, revenue and app usage per campaign within `window_days` of first touch."""
    touches = materialize(first_touch_history(spark, data_dir))
    amounts = extract_purchase_amounts(read_events(spark, data_dir))
    purchases = amounts.withColumn("is_purchase", F.lit(True))
    app_events = filter_identified_events(read_app(spark, data_dir)).selectExpr(
        "user_id", "created_at", "false AS is_purchase"
    )
    elapsed = micros_between("visited_at", "created_at")
    outcomes = (
        lookup(
            union_all(purchases, app_events),
            touches.select("user_id", "visited_at"),
            ["user_id"],
        )
        .filter((elapsed >= 0) & (elapsed < to_micros(timedelta(days=window_days))))
        .groupBy("user_id")
        .agg(
            F.count_if("is_purchase").alias("bought"),
            F.sum("cents").alias("cents"),
            F.expr("count_if(NOT is_purchase) AS app_rows"),
        )
    )
    return (
        touches.join(outcomes, "user_id", "left")
        .fillna(0)
        .groupBy("utm_source", "utm_campaign")
        .agg(
            F.count("*").alias("users"),
            F.expr("count_if(bought > 0) AS buyers"),
            F.sum("bought").alias("purchases"),
            F.sum("cents").alias("revenue_cents"),
            F.expr("count_if(app_rows > 0) AS app_users"),
        )
    )


def campaign_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by first-touch source and SKU for purchases at or after the first touch.

    Explodes each purchase row's `basket`, dropping line items lacking a `sku` or an integer `qty`.
    """
    touches = first_touch_history(spark, data_dir).select(
        "user_id", "visited_at", "utm_source"
    )
    line_items = (
        filter_user_purchases(read_events(spark, data_dir))
        .select(
            "*", unpack_object(payload(), StructType.fromDDL("basket array<string>"))
        )
        .withColumn("line", F.explode("basket"))
        .select(
            "user_id",
            "created_at",
            unpack_members("line", {"sku": "sku", "units": "qty"}),
        )
        .withColumn("units", _parse_integer("units"))
        .dropna()
    )
    return (
        lookup(line_items, materialize(touches), ["user_id"])
        .filter("created_at >= visited_at")
        .groupBy("utm_source", "sku")
        .agg(F.sum("units").alias("units"), F.count_distinct("user_id").alias("buyers"))
    )


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by first-touch week and source."""
    events = read_events(spark, data_dir)
    cohort_keys = ["cohort_week", "utm_source"]
    cohort_users = first_touch_history(spark, data_dir).select(
        "user_id", week_start(utc_date("visited_at")).alias("cohort_week"), "utm_source"
    )
    active_weeks = filter_identified_events(events).select(
        "user_id", week_start(utc_date()).alias("week")
    )
    last_day = events.agg(F.max(utc_date())).scalar()
    # Collect only one count per week for each cohort. The first touch counts as activity, so the
    # week 0 count is the cohort size.
    return (
        cohort_users.join(active_weeks.distinct(), "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            *cohort_keys, F.expr("int(date_diff(week, cohort_week) / 7) AS week_no")
        )
        .count()
        .groupBy(*cohort_keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(week_no, count))) AS by_week")
        )
        .withColumn(
            "last_week_no", (F.date_diff(last_day, "cohort_week") / 7).cast("int")
        )
        .withColumn("week_no", F.expr("explode(sequence(0, last_week_no))"))
        .selectExpr(
            *cohort_keys,
            "week_no",
            "by_week[0] AS cohort_users",
            "coalesce(by_week[week_no], 0) AS active_users",
        )
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def campaign_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate and other web session metrics per source and medium.

    Each device session is attributed to the UTM tags of its first event, anonymous or not. A bounce
    has only one distinct event id. Sessions that start untagged have a null source and medium.
    """
    sort_key = F.struct("created_at", "id", *nulls_last("utm_source", "utm_medium"))
    spans = build_activity_spans(
        parse_web(read_web(spark, data_dir).filter("device_id IS NOT NULL")),
        "device_id",
        {
            "entry": F.min(sort_key),
            "least_id": F.min("id"),
            "greatest_id": F.max("id"),
            "bought": F.bool_or(has_type("purchase")),
        },
    )
    sessions = merge_spans(
        spans,
        "device_id",
        {
            "entry": F.min("entry"),
            "bounced": F.min("least_id") == F.max("greatest_id"),
            "bought": F.bool_or("bought"),
        },
    )
    return sessions.groupBy("entry.utm_source", "entry.utm_medium").agg(
        F.count("*").alias("sessions"),
        F.expr("count_if(bounced) / count(*) AS bounce_rate"),
        F.count_if("bought").alias("buying_sessions"),
        mean_seconds(micros_between("started_at", "ended_at")).alias("mean_seconds"),
    )


def untagged_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrer hosts whose links lack UTM tags and are therefore missed by attribution."""
    host = F.lower(F.regexp_extract("referrer", _URL_HOST_PATTERN, 1))
    return (
        parse_web(read_web(spark, data_dir).filter(has_type("view")))
        .withColumns(
            {"referrer_host": host, "is_untagged": F.isnull(F.coalesce(*TAGS))}
        )
        .filter("referrer_host <> ''")
        .groupBy("referrer_host")
        .agg(
            F.count("*").alias("views"),
            F.count_if("is_untagged").alias("untagged_views"),
            F.expr("count(DISTINCT if(is_untagged, user_id, NULL)) AS untagged_users"),
        )
        .filter("untagged_views > 0")
    )


def top_landing_pages(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top landing pages by view count for each campaign source."""
    pages = materialize(
        find_tagged_visits(
            read_web(spark, data_dir).filter(has_type("view")), ["page_path"]
        )
        .dropna(subset=["utm_source", "page_path"])
        .groupBy("utm_source", "page_path")
        .agg(
            F.count("*").alias("views"), F.count_distinct("device_id").alias("devices")
        )
    )
    totals = pages.groupBy("utm_source").agg(F.sum("views").alias("source_views"))
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_window = Window.partitionBy("utm_source").orderBy(F.desc("views"), "page_path")
    return (
        pages.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(totals, "utm_source")
        .withColumn("share", F.expr("views / source_views"))
        .select("utm_source", "rank", "page_path", "views", "devices", "share")
    )
