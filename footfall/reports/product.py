"""Product reports: site navigation and app release health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import has_type
from footfall.functions.json_text import if_number, if_string, is_true, unpack_members
from footfall.functions.times import to_micros, micros_between
from footfall.operators.graph import compute_shortest_depths, compute_pagerank_scores
from footfall.operators.groups import rank_distinct_values, value_at_rank
from footfall.operators.ordered import with_lag_lead
from footfall.operators.sessions import SESSION_GAP
from footfall.operators.skew import repartition_if_small
from footfall.operators.web import with_string_member
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.inputs import read_app, read_web


def build_navigation_graph(web_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the page nodes (`node`, `views`) and transition edges (`source`, `target`, `weight`).

    A transition is two consecutive views of different pages on one device within `SESSION_GAP`.
    """
    device_views = repartition_if_small(
        web_df.filter(has_type("view") & F.isnotnull("device_id"))
    )
    views = materialize(
        with_string_member(device_views, "page_path")
        .filter("page_path IS NOT NULL")
        .selectExpr("device_id", "created_at", "id", "page_path AS target")
    )
    lagged_views = with_lag_lead(
        views,
        ["device_id"],
        ["created_at", "id", "target"],
        source=("target", -1),
        left_at=("created_at", -1),
    )
    edges = (
        lagged_views.filter("source <> target")
        .filter(micros_between("left_at", "created_at") <= to_micros(SESSION_GAP))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    pages = views.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("views")
    )
    pages, edges = run_concurrently(
        web_df.sparkSession, lambda: materialize(pages), lambda: materialize(edges)
    )
    return pages, edges


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank score over the navigation graph."""
    pages, edges = build_navigation_graph(read_web(spark, data_dir))
    scores = compute_pagerank_scores(pages, edges)
    return pages.join(scores, "node").withColumnRenamed("node", "page_path")


def page_click_depth(spark: SparkSession, data_dir: str, home: str = "/") -> DataFrame:
    """Compute observed click depth from the home page to identify deep and unreachable pages."""
    pages, edges = build_navigation_graph(read_web(spark, data_dir))
    depths = compute_shortest_depths(edges, pages.filter(F.col("node") == home))
    return pages.join(depths, "node", "left").selectExpr(
        "node AS page_path", "depth", "via AS via_path"
    )


def app_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and exact p95 load time per platform and app version."""
    json_col = "event_properties"
    json_keys = ("app_version", "load_ms", "error")
    version = if_string("app_version", json_col, "app_version")
    is_fatal = (
        has_type("error") & F.isnotnull("error") & is_true(json_col, "error", "fatal")
    )
    # Use a struct as the join key so that a null platform or version still matches.
    events = materialize(
        repartition_if_small(read_app(spark, data_dir))
        .select("*", unpack_members(json_col, {key: key for key in json_keys}))
        .select(
            F.struct("platform", version.alias("app_version")).alias("release"),
            "device_id",
            has_type("error").alias("is_error"),
            is_fatal.alias("is_fatal"),
            if_number("load_ms", json_col, "load_ms").alias("load_ms"),
        )
    )
    counts = events.groupBy("release").agg(
        F.count("*").alias("events"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_fatal").alias("fatal_errors"),
        F.expr("count_if(is_error) / count(*) AS error_rate"),
    )
    load_times = (
        rank_distinct_values(events, ["release"], "load_ms")
        .groupBy("release")
        .agg(
            value_at_rank("load_ms", "(95 * group_size + 99) div 100").alias(
                "p95_load_ms"
            )
        )
    )
    return (
        counts.join(load_times, "release", "left")
        .select("release.*", "*")
        .drop("release")
    )
