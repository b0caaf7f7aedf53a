"""K-means user segmentation by web and app activity, active days and purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import activity_counts
from footfall.functions.times import utc_date
from footfall.operators.events import filter_identified_events
from footfall.operators.groups import named
from footfall.operators.skew import lookup
from footfall.scratch import checkpoint, materialize, resolve_storage_root
from footfall.sources.inputs import read_events

FEATURE_COLUMNS = ("web_rows", "app_rows", "active_days", "purchases")

# K-means samples its initial centroids per partition, so deterministic partitioning and ordering
# make the segments reproducible on any Spark cluster.
_POINTS_PER_PARTITION = 500_000
_SEED = 7
# Convergence threshold for centroid movement. On the log scale, this is a few percent of a count.
_TOLERANCE = 0.02


def assign_segments(users: DataFrame, k: int) -> DataFrame:
    """Assign each user a k-means `segment` based on ln(1 + count) of the `FEATURE_COLUMNS`.

    Most users share their counts with many others, so the model is fitted on the distinct points,
    weighted by user count. With at most `k` distinct points, fitting is skipped because the
    optimal clustering puts each point in its own segment.
    """
    features = array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    points = materialize(users.groupBy(*FEATURE_COLUMNS).count())
    num_points = points.count()
    if num_points <= k:
        segment_id = F.row_number().over(Window.orderBy(*FEATURE_COLUMNS)) - 1
        return lookup(
            users,
            points.select(*FEATURE_COLUMNS, segment_id.alias("segment")),
            FEATURE_COLUMNS,
        )
    num_partitions = num_points // _POINTS_PER_PARTITION + 1
    partitioned = points.repartition(
        num_partitions, *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    estimator = KMeans(
        k=k, seed=_SEED, tol=_TOLERANCE, weightCol="count", predictionCol="segment"
    )
    model = estimator.fit(checkpoint(partitioned).withColumn("features", features))
    return model.transform(users.withColumn("features", features)).drop("features")


def user_segments(
    spark: SparkSession, data_dir: str, root: str | None = None, segments: int = 5
) -> DataFrame:
    """Assign each user to a segment (five by default) and compute the distance to its centroid.

    The centroids and segment sizes are written to `models/segments` under the storage root.
    """
    users = materialize(
        filter_identified_events(read_events(spark, data_dir))
        .groupBy("user_id")
        .agg(
            F.count_distinct(utc_date()).alias("active_days"), *named(activity_counts())
        )
    )
    assignments = assign_segments(users, segments)
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("users"),
        *(F.avg(F.log1p(name)).alias(f"centre_{name}") for name in FEATURE_COLUMNS),
    )
    path = f"{resolve_storage_root(spark, root)}/models/segments"
    centroids.write.mode("overwrite").parquet(path)
    broadcast_centroids = F.broadcast(spark.read.schema(centroids.schema).parquet(path))
    squared_dist = " + ".join(
        f"pow(log1p({name}) - centre_{name}, 2)" for name in FEATURE_COLUMNS
    )
    return assignments.join(broadcast_centroids, "segment").selectExpr(
        "user_id", *FEATURE_COLUMNS, "segment", f"sqrt({squared_dist}) AS distance"
    )
