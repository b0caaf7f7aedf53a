"""UTC calendar arithmetic that does not depend on the session's time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

# Timestamp resolution. `duration - TICK` turns an exclusive bound into an inclusive one.
TICK = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000

_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"


def to_micros(duration: timedelta) -> int:
    return duration // TICK


def midnight(day: date) -> datetime:
    """Return the start of a day in UTC."""
    return datetime.combine(day, time.min, UTC)


def period_number(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return a timestamp's period index since the Unix epoch. `duration` must be whole seconds."""
    return F.floor(F.unix_seconds(instant) / duration.total_seconds())


def utc_date(instant: ColumnOrName = "created_at") -> Column:
    return F.date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))


def after_midnight(day: ColumnOrName, offset: timedelta) -> Column:
    """Return the timestamp `offset` after the start of a UTC day."""
    midnight_micros = F.unix_date(day).cast("long") * to_micros(timedelta(days=1))
    return F.timestamp_micros(midnight_micros + to_micros(offset))


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def mean_seconds(duration_micros: ColumnOrName) -> Column:
    """Return the mean duration in seconds. An exact decimal sum makes it independent of row order."""
    total = F.sum(as_column(duration_micros).cast("decimal(28,0)")).cast("double")
    return total / F.count(duration_micros) / MICROS_PER_SECOND


def latest_first(instant: ColumnOrName) -> Column:
    """Return a sort key that puts the latest timestamp first when sorted ascending."""
    return F.negative(F.unix_micros(instant))


def between_days(instant: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Check if a timestamp is in an inclusive UTC date range, allowing Parquet predicate pushdown."""
    instant = as_column(instant)
    return (instant >= midnight(first_day)) & (
        instant < midnight(last_day + timedelta(days=1))
    )


def on_days(instant: ColumnOrName, days: Collection[date]) -> Column:
    """Check if a timestamp falls on any of the given UTC days, which need not be consecutive."""
    if not days:
        return F.lit(False)
    in_range = between_days(instant, min(days), max(days))
    has_gaps = (max(days) - min(days)).days >= len(set(days))
    return in_range & utc_date(instant).isin(*days) if has_gaps else in_range


def is_midnight(instant: ColumnOrName) -> Column:
    return F.pmod(F.unix_micros(instant), F.lit(to_micros(timedelta(days=1)))) == 0


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date and time into a timestamp, assuming UTC if it has no offset.

    Other formats and invalid dates return null.
    """
    text = as_column(text)
    with_zone = F.when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_zone.try_cast("timestamp_ltz")
