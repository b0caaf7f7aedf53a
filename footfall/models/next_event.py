"""Prediction of a user's next event type with a back-off Markov model.

The model is a table with one prediction per context. A context is the current and previous event
types (second order), the current type alone (first order), or empty; the most specific one in the
model is used. Second-order counts are smoothed towards the first-order distribution, so their
estimates diverge from it gradually as training examples accumulate.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import midnight
from footfall.operators.groups import first_per_key, union_all
from footfall.operators.ordered import with_lag_lead
from footfall.operators.skew import lookup
from footfall.schedule import MODEL_CUTOFF_DAY
from footfall.scratch import materialize, resolve_storage_root
from footfall.sources.inputs import read_events

EVENT_KEY = ("user_id", "created_at", "id", "event_type")
CONTEXT = ("event_type", "previous_type")


def type_sequences(events: DataFrame) -> DataFrame:
    """Deduplicate events and add `previous_type`, `next_type` and `next_at` per user.

    Events with a null in any `EVENT_KEY` column are dropped.
    """
    return with_lag_lead(
        materialize(events.select(*EVENT_KEY).dropna().distinct()),
        ["user_id"],
        EVENT_KEY[1:],
        previous_type=("event_type", -1),
        next_type=("event_type", 1),
        next_at=("created_at", 1),
    )


def train(examples: DataFrame, prior_weight: float = 1000.0) -> DataFrame:
    """Estimate the most likely next type and its probability for each context at each `depth`.

    Second-order contexts use the first-order distribution as a prior worth `prior_weight` examples.
    """
    counts = materialize(
        examples.groupBy(*CONTEXT, "next_type").agg(F.count("*").alias("hits"))
    )

    def select_best(
        candidates: DataFrame, depth: int, weight: str, smoothing: float = 0
    ) -> DataFrame:
        weighted = candidates.withColumn("weight", F.expr(weight))
        order = [F.negative("weight"), "next_type"]
        best = first_per_key(weighted, CONTEXT[:depth], order, examples=F.sum("hits"))
        return best.filter("examples > 0").selectExpr(
            f"{depth} AS depth",
            *CONTEXT[:depth],
            f"struct(next_type AS type, weight / (examples + {smoothing}D) AS confidence) AS guess",
        )

    overall = counts.groupBy("next_type").agg(F.sum("hits").alias("hits"))
    type_counts = counts.groupBy("event_type", "next_type").agg(
        F.sum("hits").alias("hits")
    )
    totals = counts.groupBy("event_type").agg(F.sum("hits").alias("total"))
    priors = lookup(type_counts, totals, ["event_type"]).selectExpr(
        "event_type", "next_type", f"{prior_weight}D * hits / total AS prior"
    )
    first_order = materialize(select_best(type_counts, 1, "hits"))
    pairs = counts.filter("previous_type IS NOT NULL")
    # Keep the first-order prediction as a candidate even if it was never observed after the pair.
    fallbacks = lookup(
        pairs.select(*CONTEXT).distinct(), first_order, ["event_type"]
    ).selectExpr(*CONTEXT, "guess.type AS next_type", "0L AS hits")
    candidates = lookup(pairs.union(fallbacks), priors, ["event_type", "next_type"])
    second_order = select_best(candidates, 2, "hits + prior", prior_weight)
    return union_all(second_order, first_order, select_best(overall, 0, "hits"))


def predict(events: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_type` and `confidence`.

    An empty model predicts the current event type with confidence 0.
    """
    joined = events
    for depth in (2, 1):
        predictions = model.filter(f"depth = {depth}").selectExpr(
            *CONTEXT[:depth], f"guess AS guess_{depth}"
        )
        joined = lookup(joined, predictions, CONTEXT[:depth], "left")
    overall = model.filter("depth = 0").select("guess").scalar()
    fallback = F.expr("struct(event_type AS type, 0D AS confidence)")
    most_specific = F.coalesce("guess_2", "guess_1", overall, fallback)
    return joined.withColumn("guess", most_specific).selectExpr(
        *events.columns, "guess.type AS predicted_type", "guess.confidence"
    )


def next_event_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = MODEL_CUTOFF_DAY,
) -> DataFrame:
    """Train on events before the cutoff and predict the next event type from the cutoff onwards."""
    events = read_events(spark, data_dir)
    sequences = materialize(type_sequences(events).filter("next_at IS NOT NULL"))
    path = f"{resolve_storage_root(spark, root)}/models/next_event"
    model = train(sequences.filter(F.col("next_at") < midnight(cutoff)))
    model.write.mode("overwrite").parquet(path)
    held_out = sequences.filter(F.col("created_at") >= midnight(cutoff))
    predictions = predict(held_out, spark.read.schema(model.schema).parquet(path))
    return predictions.select(*EVENT_KEY, "next_type", "predicted_type", "confidence")
