"""Readers for the input tables, each stored in `data_dir` as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import (
    APP,
    ATTRIBUTION_SCHEMA,
    DELIVERY_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    EVENT_SCHEMA,
    FEED_PAGE_SCHEMA,
    STORED_METRICS_SCHEMA,
    WEB,
)
from footfall.sources.files import HadoopFileSystem

INPUT_SCHEMAS = {
    "feed_pages": FEED_PAGE_SCHEMA,
    "web_events": DELIVERY_SCHEMA,
    "app_events": DELIVERY_SCHEMA,
    "stored_events": EVENT_SCHEMA,
    "stored_attribution": ATTRIBUTION_SCHEMA,
    "stored_metrics": STORED_METRICS_SCHEMA,
    "erasure_requests": ERASURE_REQUEST_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopFileSystem(spark, data_dir).exists(input_path(data_dir, name))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched API responses."""
    return read_input(spark, data_dir, "feed_pages")


def read_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed web events, one row per delivery."""
    return read_input(spark, data_dir, "web_events")


def read_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed app events, one row per delivery."""
    return read_input(spark, data_dir, "app_events")


def combine_feeds(web_df: DataFrame, app_df: DataFrame) -> DataFrame:
    """Union both feeds without deduplicating, adding a `feed` column to identify the source."""
    return web_df.withColumn("feed", F.lit(WEB)).unionByName(
        app_df.withColumn("feed", F.lit(APP)), allowMissingColumns=True
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed deliveries of both feeds, with a `feed` column identifying the source."""
    return combine_feeds(read_web(spark, data_dir), read_app(spark, data_dir))


def read_feeds_with_inferred_schema(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read each feed with the schema inferred from its files, so missing columns are detectable."""
    return {
        feed: spark.read.parquet(input_path(data_dir, f"{feed}_events"))
        for feed in (APP, WEB)
    }
