"""Repair and replay records quarantined during ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.records import repair_records
from footfall.plans.ingest import batch_name, list_fetch_days, land_pages
from footfall.schemas import EVENT_COLUMNS
from footfall.scratch import materialize, temporary_scratch
from footfall.sources.inputs import read_pages
from footfall.sources.landing import Landing

_RECOVERY_FLAGS = ("recovered", "time_replaced", "json_cleared")


def recover_rejects(landing: Landing) -> None:
    """Add each repairable rejected record to the batch for its event day and feed.

    Inserted rows are flagged as `recovered`, and only missing ones are inserted. This prevents
    duplicates even if the fetch day is re-ingested, and restores rows removed by re-ingesting
    their event day. The quarantine table retains every record, with the same flag.
    """
    rejects = landing.rejects
    batches = landing.marked_batches
    with temporary_scratch(landing.spark):
        repair_results = materialize(_repair_rejects(rejects.read()))
        recovered = repair_results.filter("recovered").select(*batches.schema.names)
        already_landed = batches.read(batches.days_of(recovered)).filter("recovered")
        missing = materialize(recovered.exceptAll(already_landed))
        if days := batches.days_of(missing):
            batches.rewrite(batches.read(days).union(missing), days)
        if unprocessed_days := rejects.days_of(
            rejects.read().filter("recovered IS NULL")
        ):
            rejects.rewrite(repair_results, unprocessed_days)


def replay_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the repairable quarantined records, and return the outcome for every rejected record.

    Days that have not been landed under the root yet are landed first.
    """
    pages = read_pages(spark, data_dir)
    landing = Landing.create(spark, root)
    if days := set(list_fetch_days(pages)).difference(landing.checks.days()):
        land_pages(pages, landing, days)
    recover_rejects(landing)
    batch = F.when(F.col("recovered"), batch_name()).alias("batch")
    repair_results = _repair_rejects(landing.rejects.read())
    return repair_results.select(
        "page_id", "record_no", *_RECOVERY_FLAGS, batch, *EVENT_COLUMNS
    )


def _repair_rejects(rejects: DataFrame) -> DataFrame:
    return repair_records(rejects.drop("id", "recovered"))
