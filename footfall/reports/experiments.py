"""Analysis of the website's A/B test."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.json_text import if_string
from footfall.functions.times import to_micros, micros_between
from footfall.operators.events import filter_identified_events
from footfall.operators.groups import first_per_key
from footfall.operators.skew import lookup, repartition_if_small
from footfall.operators.web import with_metadata
from footfall.reports.campaigns import extract_purchase_amounts
from footfall.scratch import materialize
from footfall.sources.inputs import read_events, read_web

METRICS = ("converted", "purchases", "revenue_cents")


def get_first_exposures(web: DataFrame, flag: str = "variant_b") -> DataFrame:
    """Return `exposed_at` and `in_b` from each user's earliest event with a boolean `flag`.

    Timestamp ties resolve to arm A.
    """
    exposures = (
        with_metadata(repartition_if_small(filter_identified_events(web)), [flag])
        .filter(
            F.col(flag).isin("true", "false")
            & F.isnull(if_string(flag, "metadata", flag))
        )
        .selectExpr("user_id", "created_at AS exposed_at", f"{flag} = 'true' AS in_b")
    )
    return first_per_key(exposures, ["user_id"], ["exposed_at", "in_b"])


def experiment_readout(
    spark: SparkSession, data_dir: str, window_days: int = 14
) -> DataFrame:
    """Compare the two arms' conversion, purchases and revenue per user, with standard errors.

    Each user is assigned to the arm of their first exposure, and outcomes are measured for
    `window_days` from that exposure.
    """
    exposures = materialize(get_first_exposures(read_web(spark, data_dir)))
    purchases = materialize(extract_purchase_amounts(read_events(spark, data_dir)))
    elapsed = micros_between("exposed_at", "created_at")
    outcomes = (
        lookup(purchases, exposures, ["user_id"])
        .filter((elapsed >= 0) & (elapsed < to_micros(timedelta(days=window_days))))
        .groupBy("user_id")
        .agg(F.lit(1), F.count("*"), F.sum("cents"))
        .toDF("user_id", *METRICS)
    )

    def build_stats_sql(metric: str, arm_condition: str) -> str:
        value = f"if({arm_condition}, coalesce({metric}, 0), NULL)"
        return f"struct(count({value}) AS n, avg({value}) AS mean, var_samp({value}) AS variance)"

    summaries = ", ".join(
        f"struct('{metric}' AS metric, {build_stats_sql(metric, 'NOT in_b')} AS a, {build_stats_sql(metric, 'in_b')} AS b)"
        for metric in METRICS
    )
    return (
        exposures.join(outcomes, "user_id", "left")
        .selectExpr(f"array({summaries}) AS summaries")
        .select(F.inline("summaries"))
        .selectExpr(
            "metric",
            "a.n AS users_a",
            "b.n AS users_b",
            "a.mean AS mean_a",
            "b.mean AS mean_b",
            "b.mean - a.mean AS difference",
            "sqrt(try_divide(a.variance, a.n) + try_divide(b.variance, b.n)) AS std_error",
        )
    )
