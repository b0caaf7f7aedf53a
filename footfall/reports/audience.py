"""Audience reports: event, user and device counts, user profiles and identity resolution."""

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import activity_counts, channel
from footfall.functions.times import TICK, latest_first, midnight, utc_date
from footfall.operators.attribution import first_touches
from footfall.operators.events import count_by_day, filter_identified_events
from footfall.operators.graph import connected_components
from footfall.operators.groups import named, union_all
from footfall.operators.skew import lookup
from footfall.operators.temporal import with_sums_in_range
from footfall.operators.web import find_tagged_visits
from footfall.schedule import FIRST_LANDED_DAY, LAST_LANDED_DAY, day_range
from footfall.scratch import materialize
from footfall.session import create_literal_df
from footfall.sources.inputs import read_events, read_web

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app and web events per day, omitting days without events."""
    return count_by_day(read_events(spark, data_dir))


def event_metrics_swapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts with the app and web labels swapped to match legacy dashboards."""
    return count_by_day(read_events(spark, data_dir), swap_labels=True)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LANDED_DAY,
    last_day: date = LAST_LANDED_DAY,
) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts and new user counts per day.

    Each active day starts an interval that ends before the user's next active day. The intervals
    never overlap, so each user is counted once per date without a distinct count per window. The
    window function processes one row per user and day, regardless of the user's event volume.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    intervals = (
        filter_identified_events(read_events(spark, data_dir))
        .filter(F.col("created_at") < midnight(last_day + timedelta(days=1)))
        .select("user_id", utc_date().alias("active_on"))
        .distinct()
        .select(
            "active_on",
            F.isnull(F.lag("active_on").over(user_window)).alias("is_first"),
            F.date_diff(F.lead("active_on").over(user_window), "active_on").alias(
                "days_to_next"
            ),
        )
        .groupBy(
            "active_on",
            "is_first",
            F.expr(f"least(days_to_next, {max_window_days}) AS length"),
        )
        .count()
    )
    counts = (
        intervals.withColumn("age", F.expr("explode(sequence(0, length - 1))"))
        .groupBy(F.date_add("active_on", "age").alias("date"))
        .agg(
            *(
                F.expr(f"sum(if(age < {n}, count, 0)) AS users_{n}d")
                for n in ACTIVITY_WINDOW_DAYS
            ),
            F.expr("sum(if(age = 0 AND is_first, count, 0)) AS new_users"),
        )
    )
    calendar = create_literal_df(
        spark, zip(day_range(first_day, last_day)), "date date"
    )
    return calendar.join(counts, "date", "left").fillna(0)


def event_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact event, user and device counts over a cube of date, channel and event type.

    `level` is a bitmask of the rolled-up dimensions: 4 for date, 2 for channel, 1 for event type.
    """
    dimensions = ("date", "channel", "event_type")
    actor_cols = ("is_user", "actor")
    subsets = (subset for size in range(4) for subset in combinations(dimensions, size))
    level = F.expr(
        "int(4 * grouping(date) + 2 * grouping(channel) + grouping(event_type))"
    )
    return (
        read_events(spark, data_dir)
        .select(
            utc_date().alias("date"),
            channel().alias("channel"),
            "event_type",
            F.expr("stack(2, true, user_id, false, device_id)").alias(*actor_cols),
        )
        .groupBy(*dimensions, *actor_cols)
        .count()
        .groupingSets(
            [[*subset, *actor_cols] for subset in subsets], *dimensions, *actor_cols
        )
        .agg(level.alias("level"), F.sum("count").alias("n"))
        .groupBy("level", *dimensions)
        .agg(
            F.expr("sum(if(is_user, n, 0)) AS events"),
            F.expr("sum(if(is_user AND actor IS NULL, n, 0)) AS anonymous_events"),
            F.expr("count(actor) FILTER (WHERE is_user) AS users"),
            F.expr("count(actor) FILTER (WHERE NOT is_user) AS devices"),
        )
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user: activity on both feeds, latest email and first-touch campaign."""
    counts = activity_counts()
    email = F.when(
        F.isnotnull("user_email"), F.struct(latest_first("created_at"), "user_email")
    )
    activity = (
        filter_identified_events(read_events(spark, data_dir))
        .groupBy("user_id", utc_date().alias("date"), "device_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.min(email).alias("email"),
            *named(counts),
        )
        .groupBy("user_id")
        .agg(
            F.min("first_at").alias("first_seen_at"),
            F.max("last_at").alias("last_seen_at"),
            F.count_distinct("date").alias("active_days"),
            *(F.sum(name).alias(name) for name in counts),
            F.count_distinct("device_id").alias("devices"),
            F.min("email")["user_email"].alias("user_email"),
        )
    )
    touches = first_touches(find_tagged_visits(read_web(spark, data_dir)))
    campaigns = touches.select("user_id", "visited_at", "utm_source", "utm_campaign")
    return activity.join(campaigns, "user_id", "left")


def identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and devices into connected components of the user-device graph.

    Each device is represented by its minimum user id, its `anchor`, so only users who share a
    device take part in the connected components computation.
    """
    pairs = materialize(
        read_events(spark, data_dir).select("user_id", "device_id").distinct()
    )
    devices = materialize(
        pairs.dropna(subset="device_id")
        .groupBy("device_id")
        .agg(F.min("user_id").alias("anchor"))
    )
    edges = lookup(pairs.dropna(), devices, ["device_id"])
    components = connected_components(
        edges.selectExpr("user_id AS source", "anchor AS target")
    )

    users = filter_identified_events(pairs).select("user_id").distinct()
    nodes = union_all(
        users.selectExpr(
            "'user' AS node_type", "user_id AS node_id", "user_id AS anchor"
        ),
        devices.selectExpr("'device' AS node_type", "device_id AS node_id", "anchor"),
    )
    labelled = lookup(
        nodes, components.withColumnRenamed("node", "anchor"), ["anchor"], "left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "anchor"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("anchor").alias("group_user_id"),
        F.expr("count_if(node_type = 'user') AS group_users"),
        F.expr("count_if(node_type = 'device') AS group_devices"),
    )
    return (
        lookup(members, component_stats, ["component"], "left")
        .fillna({"group_users": 0, "group_devices": 1})
        .drop("component", "anchor")
    )


def ip_burst_detection(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 60,
    burst_threshold: int = 30,
) -> DataFrame:
    """Find each IP's peak sliding-window event count to flag crawlers inflating daily counts."""
    events = read_events(spark, data_dir).filter("ip_address IS NOT NULL")
    counts = materialize(events.groupBy("ip_address", "created_at").count())
    lookback = timedelta(seconds=window_seconds) - TICK
    peaks = (
        with_sums_in_range(
            counts, counts, ["ip_address"], "created_at", lookback, recent="count"
        )
        .groupBy("ip_address")
        .agg(F.expr("min(struct(-recent AS negated, created_at)) AS peak"))
        .selectExpr(
            "ip_address", "-peak.negated AS peak_events", "peak.created_at AS peak_at"
        )
    )
    totals = (
        events.groupBy("ip_address", "device_id", "user_id")
        .count()
        .groupBy("ip_address")
        .agg(
            F.sum("count").alias("events"),
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    is_burst = F.col("peak_events") >= burst_threshold
    return totals.join(peaks, "ip_address").withColumn("is_burst", is_burst)
