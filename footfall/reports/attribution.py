"""User and purchase attribution reports: first-touch, last-touch, linear and Markov models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.attribution import (
    first_touches,
    get_last_touches,
    compute_linear_attribution,
    get_stitched_first_touches,
)
from footfall.operators.events import filter_user_purchases
from footfall.operators.markov import (
    CONVERTED,
    LOST,
    START,
    compute_state_conversion_probabilities,
)
from footfall.operators.ordered import with_lag_lead
from footfall.operators.skew import lookup
from footfall.operators.web import find_tagged_visits
from footfall.scratch import materialize
from footfall.sources.inputs import read_events, read_web


def _read_tagged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_tagged_visits(read_web(spark, data_dir))


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_user_purchases(read_events(spark, data_dir))


def first_touch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each user to the campaign of their earliest tagged web visit."""
    return first_touches(_read_tagged_visits(spark, data_dir))


def stitched_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first touches, including anonymous pre-login visits stitched to the user by device."""
    return get_stitched_first_touches(
        _read_tagged_visits(spark, data_dir), read_web(spark, data_dir)
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its user's latest tagged visit in a seven-day lookback window."""
    return get_last_touches(
        _purchases(spark, data_dir), _read_tagged_visits(spark, data_dir)
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split purchase credit equally across the prior week's tagged visits, summed per campaign."""
    group_cols = ["utm_source", "utm_campaign"]
    return compute_linear_attribution(
        _purchases(spark, data_dir), _read_tagged_visits(spark, data_dir), group_cols
    )


def build_journey_transitions(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each user's (`source`, `target`) state transitions up to their first purchase.

    A journey runs from `START` through campaign sources to `CONVERTED` or `LOST`. Campaign source
    states are prefixed with a colon so they cannot collide with those reserved states.
    """
    conversions = purchases.groupBy("user_id").agg(
        F.min("created_at").alias("converted_at")
    )
    touches = visits.selectExpr(
        "user_id", "created_at", "id", "':' || utm_source AS state"
    )
    journey_touches = lookup(
        materialize(touches.dropna()), conversions, ["user_id"], "left"
    ).filter("converted_at IS NULL OR created_at <= converted_at")
    transitions_sql = f"""stack(2,
        if(earlier IS NULL, '{START}', NULL), state,
        state, coalesce(later, if(converted_at IS NULL, '{LOST}', '{CONVERTED}'))
    ) AS (source, target)"""
    linked = with_lag_lead(
        materialize(journey_touches),
        ["user_id"],
        ["created_at", "id", "state"],
        earlier=("state", -1),
        later=("state", 1),
    )
    return linked.selectExpr("user_id", transitions_sql).dropna()


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each source by its removal effect: the share of conversions lost without it."""
    user_transitions = build_journey_transitions(
        _read_tagged_visits(spark, data_dir), _purchases(spark, data_dir)
    )
    transition_counts = materialize(
        user_transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    probabilities = compute_state_conversion_probabilities(transition_counts)
    # The fitted chain's conversion probability equals the observed conversion rate of the journeys.
    journey_count, conversion_count = transition_counts.selectExpr(
        f"sum(if(source = '{START}', weight, 0))",
        f"sum(if(target = '{CONVERTED}', weight, NULL))",
    ).first()
    conversions = F.lit(conversion_count).cast("double")
    share = F.try_divide("chance", probabilities.agg(F.sum("chance")).scalar())
    return (
        user_transitions.groupBy(F.col("target").alias("state"))
        .agg(F.count_distinct("user_id").alias("users"))
        .join(probabilities, "state")
        .select(
            F.expr("substr(state, 2) AS utm_source"),
            "users",
            (F.col("chance") * journey_count / conversions).alias("removal_effect"),
            (share * conversions).alias("credit"),
        )
    )
