"""Sample data dates, used as defaults for trial runs when the caller provides none.

The CLI does not use these defaults when a storage root is given.
"""

from calendar import monthrange
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

# Each day's data is fetched and loaded at 02:00 UTC the next day.
RUN_DELAY = timedelta(days=1, hours=2)

# Days whose batches have been landed.
FIRST_LANDED_DAY = date(2021, 5, 1)
LAST_LANDED_DAY = date(2021, 6, 11)

# Days that have been fetched but not landed yet.
FIRST_PENDING_DAY = date(2021, 6, 12)
LAST_PENDING_DAY = date(2021, 6, 17)

# The landed day that the single-table jobs reload, and the backfill date range.
RELOAD_DAY = date(2021, 5, 10)
FIRST_BACKFILL_DAY = date(2021, 5, 8)
LAST_BACKFILL_DAY = date(2021, 5, 21)

# Time of the last full rebuild of event_sequence.
LAST_SEQUENCE_REBUILD = datetime(2021, 6, 10, 2, tzinfo=UTC)

# Start times of the scheduled nightly runs; one run was missed.
NIGHTLY_STARTS = tuple(datetime(2021, 6, day, 2, tzinfo=UTC) for day in (8, 9, 11))

# Train/test cutoffs: models are trained on data before these days and evaluated on what follows.
MODEL_CUTOFF_DAY = date(2021, 5, 29)
FIRST_FORECAST_DAY = date(2021, 6, 5)


def day_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def expand_to_full_months(days: Iterable[date]) -> list[date]:
    """Return all dates in the months containing `days`, in ascending order."""
    months = sorted({(day.year, day.month) for day in days})
    return [
        date(*month, n + 1) for month in months for n in range(monthrange(*month)[1])
    ]
