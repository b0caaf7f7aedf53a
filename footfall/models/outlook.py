"""Two-week purchase propensity and churn prediction for recently active users.

Both models are ridge logistic regressions. They train on features as of two weeks before the
cutoff and labels observed up to it, so no data from the cutoff onwards can leak into a score.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import from_feed, has_type
from footfall.functions.times import (
    between_days,
    to_micros,
    micros_between,
    midnight,
    utc_date,
)
from footfall.operators.attribution import first_touches
from footfall.operators.events import filter_identified_events
from footfall.operators.web import find_tagged_visits
from footfall.schedule import MODEL_CUTOFF_DAY
from footfall.schemas import APP, WEB
from footfall.scratch import materialize, resolve_storage_root
from footfall.session import create_literal_df
from footfall.sources.inputs import read_events

HORIZON = timedelta(days=14)
COUNTED_TYPES = ("purchase", "checkout", "add_to_cart", "search", "sign_up", "error")
# Feature-hashing buckets for first-touch sources, so new sources need no vocabulary.
SOURCE_BUCKETS = 8
RIDGE_PENALTY = 0.01
# Floating-point summation order is non-deterministic; rounding makes scores reproducible.
SCORE_DECIMALS = 6

_DAY = timedelta(days=1)


def behaviour_aggregates() -> list[Column]:
    """Return feature aggregates over a user's recent events, which need a `days_ago` column."""
    return [
        F.count("*"),
        F.count_distinct(utc_date()),
        F.expr("count_if(days_ago <= 7)"),
        F.expr("count_if(days_ago > 7)"),
        F.count_if(from_feed(APP)),
        *(F.count_if(has_type(event_type)) for event_type in COUNTED_TYPES),
        F.min("days_ago"),
        F.max("days_ago"),
    ]


def user_features(events: DataFrame, touches: DataFrame, cutoff: date) -> DataFrame:
    """Build a `features` array for each user active in the horizon before `cutoff`."""
    age_micros = micros_between("created_at", F.lit(midnight(cutoff)))
    behaviour = (
        events.filter(between_days("created_at", cutoff - HORIZON, cutoff - _DAY))
        .withColumn("days_ago", age_micros / to_micros(_DAY))
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("last_seen_at"),
            F.array(*map(F.log1p, behaviour_aggregates())).alias("behaviour"),
        )
    )
    source_buckets = touches.filter(F.col("visited_at") < midnight(cutoff)).selectExpr(
        "user_id", f"pmod(hash(lower(trim(utm_source))), {SOURCE_BUCKETS}) AS bucket"
    )
    one_hot_expr = (
        f"transform(sequence(0, {SOURCE_BUCKETS - 1}), n -> double(n <=> bucket))"
    )
    return behaviour.join(source_buckets, "user_id", "left").selectExpr(
        "user_id", "last_seen_at", f"behaviour || {one_hot_expr} AS features"
    )


def with_outcomes(users: DataFrame, events: DataFrame, cutoff: date) -> DataFrame:
    """Add the `purchased` and `churned` labels for the horizon starting at `cutoff`."""
    retained_users = (
        events.filter(between_days("created_at", cutoff, cutoff + HORIZON - _DAY))
        .groupBy("user_id")
        .agg(F.count_if(has_type("purchase")).alias("purchases"))
    )
    return users.join(retained_users, "user_id", "left").selectExpr(
        *users.columns,
        "coalesce(purchases, 0) > 0 AS purchased",
        "purchases IS NULL AS churned",
    )


def train(examples: DataFrame, label_col: str, path: str) -> None:
    """Fit a logistic regression of the boolean `label_col` on `features` and save it to `path`.

    One all-zero example per class acts as a prior, so the model can be fitted even when every
    user has the same label.
    """
    zeros = [0.0] * (len(behaviour_aggregates()) + SOURCE_BUCKETS)
    prior = create_literal_df(
        examples.sparkSession,
        [(zeros, False), (zeros, True)],
        "x array<double>, y boolean",
    ).coalesce(1)
    training_data = materialize(
        examples.select("features", label_col).union(prior)
    ).select(
        array_to_vector("features").alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY)
    estimator.fit(training_data).write().overwrite().save(path)


def score_users(
    events: DataFrame, label_col: str, cutoff: date, root: str
) -> DataFrame:
    """Train and save a model of `label_col`, then score users recently active as of `cutoff`."""
    events, path = filter_identified_events(events), f"{root}/models/{label_col}"
    web_history = events.filter(
        from_feed(WEB) & (F.col("created_at") < midnight(cutoff))
    )
    touches = materialize(first_touches(find_tagged_visits(web_history)))

    def build_examples(as_of: date) -> DataFrame:
        return with_outcomes(user_features(events, touches, as_of), events, as_of)

    train(build_examples(cutoff - HORIZON), label_col, path)
    model = GeneralizedLinearRegressionModel.load(path)
    scored = model.transform(
        build_examples(cutoff).withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn("score", F.round("prediction", SCORE_DECIMALS))


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = MODEL_CUTOFF_DAY,
) -> DataFrame:
    """Return each recently active user's two-week purchase probability and actual outcome."""
    events = read_events(spark, data_dir)
    scored = score_users(events, "purchased", cutoff, resolve_storage_root(spark, root))
    return scored.select("user_id", "score", "purchased")


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = MODEL_CUTOFF_DAY,
) -> DataFrame:
    """Return each recently active user's two-week churn probability and actual outcome."""
    events = read_events(spark, data_dir)
    scored = score_users(events, "churned", cutoff, resolve_storage_root(spark, root))
    return scored.select("user_id", "last_seen_at", "score", "churned")
