"""Attribution of users and purchases to tagged web visits.

In this module, `visits` are web rows with one column per tag, at least one of which is populated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, nulls_last
from footfall.functions.times import utc_date
from footfall.operators.events import filter_identified_events
from footfall.operators.groups import first_per_key
from footfall.operators.skew import lookup
from footfall.operators.temporal import as_of_join, with_sums_in_range
from footfall.schemas import TAGS
from footfall.scratch import materialize

VISIT_COLUMNS = ("user_id", "created_at", "id", *TAGS)
LOOKBACK = timedelta(days=7)
LOGIN_WINDOW = timedelta(days=30)


def visit_order(tags: Sequence[str] = TAGS) -> list[ColumnOrName]:
    """Return the sort keys for visits: time, then id, then tags, with nulls last."""
    return ["created_at", *nulls_last("id", *tags)]


def first_visits(visits: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Return each identified user's earliest visit, with all tags taken from that row."""
    candidates = filter_identified_events(visits).select(
        "user_id", "created_at", "id", *tags
    )
    return first_per_key(candidates, ["user_id"], visit_order(tags))


def first_touches(visits: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Return `first_visits` in the attribution table's schema."""
    return (
        first_visits(visits, tags)
        .withColumnRenamed("created_at", "visited_at")
        .drop("id")
    )


def filter_unattributed_touches(touches: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the first touches of users who have no record in `history` on an earlier day."""
    attributed = history.groupBy(F.col("user_id").alias("known_user")).agg(
        F.min("visited_at").alias("known_since")
    )
    on_earlier_day = utc_date("known_since") < utc_date("visited_at")
    return touches.join(
        attributed, F.expr("user_id = known_user") & on_earlier_day, "left_anti"
    )


def get_stitched_first_touches(
    visits: DataFrame, web_events: DataFrame, login_window: timedelta = LOGIN_WINDOW
) -> DataFrame:
    """Return first touches after stitching anonymous visits to the next user on the same device.

    `stitched` is true if the selected visit was originally anonymous.
    """
    visits = materialize(visits.select(*VISIT_COLUMNS, "device_id"))
    anonymous = visits.filter("user_id IS NULL AND device_id IS NOT NULL").drop(
        "user_id"
    )
    logins = filter_identified_events(web_events).select(
        "device_id", "created_at", "user_id"
    )
    device_users = materialize(
        lookup(
            logins, anonymous.select("device_id").distinct(), ["device_id"], "left_semi"
        )
        .groupBy("device_id", F.col("created_at").alias("seen_at"))
        .agg(F.min("user_id").alias("user_id"))
    )
    stitched = as_of_join(
        anonymous,
        device_users,
        ["device_id"],
        "created_at",
        "seen_at",
        login_window,
        forward=True,
    )
    candidates = filter_identified_events(
        visits.withColumn("stitched", F.lit(False)).unionByName(
            stitched.drop("seen_at").withColumn("stitched", F.lit(True))
        )
    )
    earliest = first_per_key(
        candidates.drop("device_id"), ["user_id"], [*visit_order(), "stitched"]
    )
    return earliest.withColumnRenamed("created_at", "visited_at").drop("id")


def get_last_touches(
    purchases: DataFrame, visits: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Join each purchase to its user's latest visit in the `lookback` window, or nulls if none."""
    touches = filter_identified_events(visits).selectExpr(
        "user_id", "id AS touch_id", "created_at AS touched_at", *TAGS
    )
    deduplicated_touches = first_per_key(
        touches, ["user_id", "touched_at"], ["touch_id", *nulls_last(*TAGS)]
    )
    return as_of_join(
        filter_identified_events(purchases).selectExpr(
            "id", "user_id", "created_at AS purchased_at"
        ),
        materialize(deduplicated_touches),
        ["user_id"],
        "purchased_at",
        "touched_at",
        lookback,
    )


def compute_linear_attribution(
    purchases: DataFrame,
    visits: DataFrame,
    by: Sequence[str],
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Split each purchase's credit equally among the visits in its `lookback` window.

    Credit is aggregated by the tags in `by`. Two passes avoid joining purchases to visits: the
    first counts each purchase's visits to get its share, and the second sums the shares of the
    purchases that follow each visit.
    """
    keys = ["user_id", "created_at"]
    touches = materialize(
        filter_identified_events(visits)
        .groupBy(*keys, *by)
        .agg(F.count("*").alias("visits"))
    )
    purchase_counts = (
        filter_identified_events(purchases)
        .groupBy(*keys)
        .agg(F.count("*").alias("purchases"))
    )
    shares = (
        with_sums_in_range(
            purchase_counts,
            touches,
            ["user_id"],
            "created_at",
            before=lookback,
            n="visits",
        )
        .filter("n > 0")
        .selectExpr(*keys, "CAST(purchases / n AS decimal(36, 22)) AS share")
    )
    credited = with_sums_in_range(
        touches,
        materialize(shares),
        ["user_id"],
        "created_at",
        after=lookback,
        earned="share",
    )
    return (
        credited.filter("earned > 0")
        .groupBy(*by)
        .agg(
            F.expr("sum(double(earned) * visits) AS credit"),
            F.sum("visits").alias("credited_touches"),
        )
    )
