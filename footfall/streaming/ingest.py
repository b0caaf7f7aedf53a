"""Streaming ingestion of API page records into the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.columns import slug
from footfall.operators.pages import with_parsed_body
from footfall.operators.records import convert_records
from footfall.schemas import EVENT_COLUMNS, FEED_PAGE_SCHEMA
from footfall.session import create_literal_df
from footfall.sources.landing import FEED_PARTITION_COLUMN
from footfall.streaming.job import StreamJob

LANDED = "landed"
REJECTED = "rejected"
UNUSABLE = "unusable"


def classify_page_records(pages: DataFrame) -> DataFrame:
    """Return one row per landed or rejected record and per unusable page, with its `outcome`.

    For an unusable page, `record` holds the raw body and `reason` is `no_body` or `bad_body`.
    """
    records = (
        with_parsed_body(pages)
        .selectExpr(
            "page_id",
            "feed",
            "fetch_day",
            "records IS NOT NULL AS is_usable",
            "posexplode(coalesce(records, array(body))) AS (index, record)",
        )
        .withColumn("record_no", F.expr("if(is_usable, index + 1, NULL)"))
        .withColumn("bad_body", F.expr("if(is_usable, NULL, record)"))
        .drop("index")
    )
    outcome_exprs = {
        "outcome": f"""CASE WHEN NOT is_usable THEN '{UNUSABLE}'
                            WHEN reason IS NULL THEN '{LANDED}' ELSE '{REJECTED}' END""",
        "reason": "if(is_usable, reason, if(bad_body IS NULL, 'no_body', 'bad_body'))",
        "record": "if(is_usable, record, bad_body)",
    }
    return (
        convert_records(records)
        .withColumns({name: F.expr(expr) for name, expr in outcome_exprs.items()})
        .withColumn(FEED_PARTITION_COLUMN, slug("feed"))
        .drop("is_usable", "bad_body", "sent")
    )


class PageStream(StreamJob):
    """Appends records partitioned by outcome, day and feed via Spark's exactly-once file sink."""

    name = "landing"
    inputs = ("feed_pages",)

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        writer = classify_page_records(pages).writeStream.format("parquet")
        partitioned_writer = writer.partitionBy(
            "outcome", "fetch_day", FEED_PARTITION_COLUMN
        )
        return partitioned_writer.option("path", f"{self.folder}/records")

    def read(self) -> DataFrame:
        landed_df = self._written().filter(F.col("outcome") == LANDED)
        return landed_df.select("page_id", "record_no", "feed", *EVENT_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """Return the raw rejected records and unusable pages with their rejection reasons."""
        quarantined_df = self._written().filter(F.col("outcome") != LANDED)
        return quarantined_df.select(
            "page_id", "record_no", "feed", "fetch_day", "reason", "record"
        )

    def _written(self) -> DataFrame:
        schema = classify_page_records(
            create_literal_df(self.spark, [], FEED_PAGE_SCHEMA)
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/records")


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest records incrementally as API pages arrive and return the landed rows.

    A stream cannot know whether a page will be superseded, so every usable page is ingested.
    """
    return PageStream(spark, root).replay(data_dir)
