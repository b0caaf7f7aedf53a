"""Reports on late-arriving events and their impact on the nightly run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import after_midnight, to_micros, micros_between, utc_date
from footfall.operators.attribution import visit_order
from footfall.operators.events import filter_identified_events
from footfall.operators.web import find_tagged_visits
from footfall.schedule import RUN_DELAY
from footfall.schemas import TAGS
from footfall.sources.inputs import read_events, read_web

PERCENTILES = (50, 90, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def is_late() -> Column:
    """Return whether a row arrived too late for the run that loads its event date."""
    return F.col("received_at") >= after_midnight(utc_date(), RUN_DELAY)


def late_event_rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving events per feed and day, with the lookback needed to load them.

    A day needs a rerun only if every delivery of some id was late. Late redeliveries of on-time
    events cause no data loss.
    """
    overdue = micros_between(after_midnight("date", RUN_DELAY), "last_received_at")
    runs_missed = f"if(overdue < 0, 0, overdue div {to_micros(timedelta(days=1))} + 1)"
    return (
        read_events(spark, data_dir)
        .groupBy("feed", utc_date().alias("date"), "id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_late()).alias("late"),
            F.max("received_at").alias("received_at"),
        )
        .groupBy("feed", "date")
        .agg(
            F.sum("deliveries").alias("row_count"),
            F.sum("late").alias("late_rows"),
            F.expr("count_if(late = deliveries) AS missed_ids"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("overdue", overdue)
        .selectExpr(
            "* EXCEPT (overdue)",
            f"int({runs_missed}) AS lookback_days",
            "missed_ids > 0 AS needs_rerun",
        )
    )


def attribution_late_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users whose attribution is wrong or missing when late-arriving visits are excluded."""
    visit = F.struct(*visit_order())
    is_match = " AND ".join(
        f"actual.{name} <=> on_time.{name}" for name in ("created_at", *TAGS)
    )
    return (
        find_tagged_visits(filter_identified_events(read_web(spark, data_dir)))
        .groupBy("user_id")
        .agg(
            F.min(visit).alias("actual"),
            F.min(F.when(~is_late(), visit)).alias("on_time"),
        )
        .filter(f"NOT ({is_match})")
        .selectExpr(
            "user_id",
            "actual.created_at AS visited_at",
            "actual.utm_source",
            "actual.utm_campaign",
            "on_time.created_at AS on_time_visited_at",
            "on_time.utm_source AS on_time_utm_source",
            "on_time.utm_campaign AS on_time_utm_campaign",
        )
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of event arrival delay to help schedule runs."""
    delays = F.percentile_approx(
        micros_between("created_at", "received_at"),
        [percentile / 100 for percentile in PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    delay_by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "delays")
    )
    return (
        read_events(spark, data_dir)
        .groupBy("feed", utc_date().alias("date"))
        .agg(F.count("*").alias("row_count"), delays.alias("delays"))
        .select("*", delay_by_percentile.alias("percentile", "delay_micros"))
        .select("feed", "date", "percentile", "row_count", "delay_micros")
    )
