"""Unsupervised detection of crawlers and shared terminals.

Each signal is log-transformed and compared with a baseline across all devices. The baseline is
estimated from quantiles, which are robust to outliers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import is_anonymous
from footfall.functions.times import period_number
from footfall.scratch import materialize
from footfall.sources.inputs import read_events

# The 95th percentile of the standard normal distribution.
_NORMAL_P95 = 1.645
# Lower bound on the log-scale standard deviation, for signals with near-zero variance.
_MIN_STDDEV = 0.4


def device_signals(events: DataFrame) -> DataFrame:
    """Compute each device's event count, distinct users, anonymous share and event rates."""
    events = events.filter("device_id IS NOT NULL")
    rates = (
        events.groupBy("device_id", period_number("created_at", timedelta(minutes=1)))
        .agg(F.count_distinct("id").alias("in_minute"))
        .groupBy("device_id")
        .agg(
            F.max("in_minute").alias("peak_per_minute"),
            F.avg("in_minute").alias("mean_per_minute"),
        )
    )
    volume = events.groupBy("device_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        (F.count_if(is_anonymous()) / F.count("*")).alias("anonymous_share"),
    )
    return volume.join(rates, "device_id")


def signal_z_scores(devices: DataFrame, *signals: str) -> list[Column]:
    """Return a robust z-score for each log-transformed signal, with negatives clipped to zero."""
    log_cols = [F.log(F.greatest(signal, F.lit(1))) for signal in signals]
    quantiles = devices.agg(
        *(F.percentile_approx(col, [0.5, 0.95]) for col in log_cols)
    ).first()

    def z_score(col: Column, median_and_p95: list[float] | None) -> Column:
        median, p95 = median_and_p95 or (0, 0)
        stddev = max((p95 - median) / _NORMAL_P95, _MIN_STDDEV)
        return F.greatest((col - median) / stddev, F.lit(0))

    return list(map(z_score, log_cols, quantiles))


def bot_device_scores(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score each device and classify it as ordinary, a crawler or a shared terminal.

    Crawlers have unusually high event rates, and shared terminals have unusually many users.
    Scores are in standard deviations; the higher one sets `verdict` if it reaches `threshold`.
    """
    devices = materialize(device_signals(read_events(spark, data_dir)))
    peak_z, mean_z, users_z = signal_z_scores(
        devices, "peak_per_minute", "mean_per_minute", "users"
    )
    verdict = f"""CASE WHEN greatest(crawler_score, shared_score) < {threshold} THEN 'ordinary'
                       WHEN crawler_score >= shared_score THEN 'crawler'
                       ELSE 'shared_terminal' END"""
    scored = devices.withColumns(
        {"crawler_score": (peak_z + mean_z) / 2, "shared_score": users_z}
    )
    return scored.withColumn("verdict", F.expr(verdict))
