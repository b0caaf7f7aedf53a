"""Behaviour reports based on each user's event sequence across app and web."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import activity_counts, has_type
from footfall.functions.times import (
    MICROS_PER_SECOND,
    mean_seconds,
    to_micros,
    micros_between,
    utc_date,
)
from footfall.operators.events import filter_identified_events
from footfall.operators.groups import rank_distinct_values, union_all, value_at_rank
from footfall.operators.ordered import with_lag_lead
from footfall.operators.patterns import mine_frequent_patterns
from footfall.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from footfall.operators.skew import lookup
from footfall.scratch import materialize
from footfall.sources.inputs import read_events

FUNNEL_STEPS = ("view", "add_to_cart", "checkout", "purchase")
FUNNEL_WINDOW = timedelta(days=7)


def _read_user_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return filter_identified_events(read_events(spark, data_dir)).select(
        "user_id", "created_at", *columns
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive event types, with probabilities and mean time gaps."""
    events = _read_user_events(spark, data_dir, "id", "event_type")
    event_pairs = with_lag_lead(
        events.withColumn("is_untyped", F.isnull("event_type")),
        ["user_id"],
        ["created_at", "id", "is_untyped", "event_type"],
        to_type=("event_type", 1),
        next_at=("created_at", 1),
    )
    transition_count = F.count("*")
    # This window runs over the aggregated rows, one per pair of event types.
    from_type_total = F.sum(transition_count).over(Window.partitionBy("from_type"))
    return (
        event_pairs.filter("next_at IS NOT NULL")
        .withColumnRenamed("event_type", "from_type")
        .groupBy("from_type", "to_type")
        .agg(
            transition_count.alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            (transition_count / from_type_total).alias("probability"),
            mean_seconds(micros_between("created_at", "next_at")).alias(
                "mean_gap_seconds"
            ),
        )
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes."""
    counts = activity_counts()
    sort_key = F.struct("created_at", "id")
    spans = build_activity_spans(
        _read_user_events(spark, data_dir, "id", "feed", "event_type"),
        "user_id",
        {"first_event": F.min(sort_key), "last_event": F.max(sort_key), **counts},
    )
    boundary_ids = {
        "first_id": F.min("first_event")["id"],
        "last_id": F.max("last_event")["id"],
    }
    return merge_spans(
        spans, "user_id", boundary_ids | {name: F.sum(name) for name in counts}
    )


def paths_to_purchase(
    spark: SparkSession, data_dir: str, path_length: int = 4, top_n: int = 100
) -> DataFrame:
    """Rank the most common sequences of event types that immediately precede a purchase."""
    lag_specs = {f"back_{n}": ("event_type", -n) for n in range(path_length, 0, -1)}
    events = _read_user_events(spark, data_dir, "id", "event_type").filter(
        "event_type IS NOT NULL"
    )
    sort_order = [F.desc("purchases"), "path"]
    return (
        with_lag_lead(
            events, ["user_id"], ["created_at", "id", "event_type"], **lag_specs
        )
        .filter(has_type("purchase"))
        .groupBy(F.concat_ws(">", *lag_specs).alias("path"))
        .agg(
            F.count("*").alias("purchases"), F.count_distinct("user_id").alias("users")
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*")
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, cart, checkout and purchase funnel within a week of a user's first view."""
    events = _read_user_events(spark, data_dir, "event_type")
    step_users = materialize(
        events.filter(has_type(FUNNEL_STEPS[0]))
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("entered_at"),
            F.min("created_at").alias("reached_at"),
        )
    )
    step_dfs = [step_users.withColumn("step", F.lit(1))]
    for step, event_type in enumerate(FUNNEL_STEPS[1:], start=2):
        step_users = materialize(
            lookup(events.filter(has_type(event_type)), step_users, ["user_id"])
            .filter("created_at > reached_at")
            .filter(
                micros_between("entered_at", "created_at") < to_micros(FUNNEL_WINDOW)
            )
            .groupBy("user_id", "entered_at")
            .agg(F.min("created_at").alias("reached_at"))
        )
        step_dfs.append(step_users.withColumn("step", F.lit(step)))

    def summarize_step(step: int, event_type: str) -> Column:
        elapsed = F.when(
            F.col("step") == step, micros_between("entered_at", "reached_at")
        )
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(event_type).alias("event_type"),
            F.count(elapsed).alias("users"),
            (F.count(elapsed) / F.expr("count_if(step = 1)")).alias("share"),
            mean_seconds(elapsed).alias("mean_seconds"),
        )

    summaries = F.array(
        *(summarize_step(*step) for step in enumerate(FUNNEL_STEPS, start=1))
    )
    return (
        union_all(*step_dfs)
        .groupBy(utc_date("entered_at").alias("cohort_date"))
        .agg(summaries.alias("steps"))
        .select("cohort_date", F.inline("steps"))
    )


def channel_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily user transitions between web and app, with the median time gap per direction."""
    event_pairs = with_lag_lead(
        _read_user_events(spark, data_dir, "id", "feed"),
        ["user_id"],
        ["created_at", "id", "feed"],
        from_feed=("feed", -1),
        left_at=("created_at", -1),
    )
    handoffs = materialize(
        event_pairs.filter("from_feed <> feed").select(
            utc_date().alias("date"),
            "from_feed",
            F.col("feed").alias("to_feed"),
            "user_id",
            micros_between("left_at", "created_at").alias("gap"),
        )
    )
    group_keys = ["date", "from_feed", "to_feed"]
    counts = handoffs.groupBy(*group_keys).agg(
        F.count("*").alias("handoffs"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("gap") <= to_micros(SESSION_GAP)).alias("quick_handoffs"),
    )
    middle_sum = value_at_rank("gap", "(group_size + 1) div 2") + value_at_rank(
        "gap", "group_size div 2 + 1"
    )
    medians = (
        rank_distinct_values(handoffs, group_keys, "gap")
        .groupBy(*group_keys)
        .agg((middle_sum / (2 * MICROS_PER_SECOND)).alias("median_gap_seconds"))
    )
    return counts.join(medians, group_keys)


def frequent_event_patterns(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Mine daily user sequences for frequent patterns of two to four event types, allowing gaps."""
    events = _read_user_events(spark, data_dir, "id", "event_type").filter(
        "event_type IS NOT NULL"
    )
    return mine_frequent_patterns(
        events.withColumn("date", utc_date()),
        keys=["user_id", "date"],
        order=["created_at", "id", "event_type"],
        item="event_type",
        min_support=min_support,
    )
