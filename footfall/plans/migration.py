"""Migrate the attribution table to a different set of campaign tags."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.attribution import first_touches
from footfall.operators.web import find_tagged_visits
from footfall.scratch import materialize
from footfall.sources.inputs import read_web
from footfall.sources.warehouse import Warehouse

_CHANGE_TYPE_SQL = """CASE WHEN old_visited_at IS NULL THEN 'added' WHEN visited_at IS NULL THEN 'removed'
                  WHEN visited_at = old_visited_at THEN 'kept' ELSE 'moved' END AS change"""


def attribution_tag_migration(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tags: Sequence[str] = ("utm_campaign", "utm_id", "utm_medium", "utm_source"),
) -> DataFrame:
    """Rebuild attribution with new tags, and report how each user's first touch changed.

    `data_dir` must contain the full web event history. Subsequent jobs on the same root use the
    new tags. A new warehouse is first populated using its old tags as a baseline.
    """
    if not tags or not all(re.fullmatch(r"utm_\w+", tag) for tag in tags):
        raise ValueError(f"not a list of campaign tags: {tags}")
    warehouse = Warehouse.create(spark, root)
    web = read_web(spark, data_dir)

    def rebuild_attribution() -> None:
        visits = find_tagged_visits(web, tags=warehouse.tags)
        warehouse.attribution.overwrite(first_touches(visits, warehouse.tags))

    if warehouse.attribution.is_unwritten():
        rebuild_attribution()
    existing = warehouse.attribution.read()
    baseline = materialize(
        existing.selectExpr("user_id", "visited_at AS old_visited_at")
    )
    warehouse.adopt_tags(tags)
    rebuild_attribution()
    diff = baseline.join(warehouse.attribution.read(), "user_id", "full").selectExpr(
        "*", _CHANGE_TYPE_SQL
    )
    return diff.select("user_id", "change", "old_visited_at", "visited_at", *tags)
