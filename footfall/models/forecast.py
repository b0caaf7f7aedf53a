"""Hourly traffic forecasting: a daily level per weekday multiplied by an hour-of-day profile."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import between_days, midnight, period_number
from footfall.schedule import FIRST_FORECAST_DAY, FIRST_LANDED_DAY, day_range
from footfall.schemas import APP, WEB
from footfall.scratch import materialize
from footfall.session import create_literal_df
from footfall.sources.inputs import read_events

_HOUR = timedelta(hours=1)


def hourly_counts(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count rows per feed and UTC hour in a date range as `actual`, zero-filling empty hours."""
    calendar = create_literal_df(
        events.sparkSession,
        [
            (feed, midnight(day) + hour * _HOUR, day, day.weekday(), hour)
            for feed in (APP, WEB)
            for day in day_range(first_day, last_day)
            for hour in range(24)
        ],
        "feed string, hour_start timestamp_ltz, date date, weekday int, hour int",
    )
    hour_start = F.timestamp_seconds(period_number("created_at", _HOUR) * _HOUR.seconds)
    counts = (
        events.filter(between_days("created_at", first_day, last_day))
        .groupBy("feed", hour_start.alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )
    return calendar.join(counts, ["feed", "hour_start"], "left").fillna(0, "actual")


def weekly_pattern(history: DataFrame) -> DataFrame:
    """Estimate the event count (`forecast`) per feed, weekday and hour.

    A weekday's level is the median of its past totals, so it is robust to one outage or spike.
    """
    levels = (
        history.groupBy("feed", "weekday", "date")
        .agg(F.sum("actual").alias("total"))
        .groupBy("feed", "weekday")
        .agg(F.median("total").alias("level"))
    )
    hour_total = F.sum("actual")
    profile = history.groupBy("feed", "hour").agg(
        F.try_divide(
            hour_total, F.sum(hour_total).over(Window.partitionBy("feed"))
        ).alias("share")
    )
    return levels.join(profile, "feed").selectExpr(
        "feed", "weekday", "hour", "level * share AS forecast"
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: date = FIRST_LANDED_DAY,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 7,
) -> DataFrame:
    """Return forecast and actual hourly event counts per feed, for one week by default."""
    last_day = first_day + timedelta(days=days - 1)
    counts = materialize(
        hourly_counts(read_events(spark, data_dir), history_from, last_day)
    )
    is_history = F.col("date") < first_day
    return (
        counts.filter(~is_history)
        .join(
            weekly_pattern(counts.filter(is_history)),
            ["feed", "weekday", "hour"],
            "left",
        )
        .fillna(0.0, "forecast")
        .select("feed", "hour_start", "actual", "forecast")
    )
