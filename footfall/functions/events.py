"""Column expressions for classifying and counting events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import APP, APP_ONLY_COLUMNS, JSON_COLUMNS, WEB


def channel() -> Column:
    """Return `web` if all app-only columns are null, else `app`, regardless of the source feed."""
    return F.when(F.isnull(F.coalesce(*APP_ONLY_COLUMNS)), WEB).otherwise(APP)


def from_feed(feed: str) -> Column:
    return F.col("feed") == feed


def has_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def is_anonymous() -> Column:
    """Check if the user id is null. An empty string counts as a valid user id."""
    return F.isnull("user_id")


def payload() -> Column:
    """Return the free-form JSON column for the row's source feed."""
    return F.when(from_feed(WEB), F.col(JSON_COLUMNS[WEB])).otherwise(
        F.col(JSON_COLUMNS[APP])
    )


def activity_counts() -> dict[str, Column]:
    """Return aggregate expressions for the row count of each feed and the purchase count."""
    return {
        "web_rows": F.count_if(from_feed(WEB)),
        "app_rows": F.count_if(from_feed(APP)),
        "purchases": F.count_if(has_type("purchase")),
    }
