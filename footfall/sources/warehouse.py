"""The four warehouse tables under a storage root."""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.operators.groups import union_all
from footfall.schemas import (
    EVENT_SCHEMA,
    EVENT_METRICS_SCHEMA,
    EVENT_SEQUENCE_SCHEMA,
    QUARANTINED_EVENT_SCHEMA,
    TAGS,
    build_attribution_schema,
)
from footfall.scratch import resolve_storage_root
from footfall.session import run_concurrently
from footfall.sources.files import HadoopFileSystem
from footfall.sources.inputs import has_input, read_input
from footfall.sources.tables import (
    BucketTable,
    DayTable,
    MonthTable,
    PartitionedTable,
    Table,
)

# Maps each table to the input containing its export from a previous warehouse.
STORED_INPUTS = {
    "event": "stored_events",
    "event_metrics": "stored_metrics",
    "attribution": "stored_attribution",
}

SNAPSHOT_COLUMNS = (
    "table_name",
    "id",
    "user_id",
    "created_at",
    "event_type",
    "previous_id",
    "next_id",
    *EVENT_METRICS_SCHEMA.names,
    "visited_at",
)


class Warehouse:
    """The tables maintained by the jobs, including quarantined events.

    Partitioning reflects each table's size: events by day, attribution by month, and event
    sequences by user bucket. The daily metrics are unpartitioned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.event = DayTable(spark, f"{root}/event", EVENT_SCHEMA, "created_at")
        self.event_sequence = BucketTable(
            spark, f"{root}/event_sequence", EVENT_SEQUENCE_SCHEMA, "user_id"
        )
        self.event_metrics = Table(
            spark, f"{root}/event_metrics", EVENT_METRICS_SCHEMA, "date"
        )
        self.set_aside = DayTable(
            spark,
            f"{root}/set_aside/loads",
            QUARANTINED_EVENT_SCHEMA,
            "created_at",
            is_thin=True,
        )
        self.archive = DayTable(
            spark, f"{root}/event_archive", EVENT_SCHEMA, "created_at"
        )
        self._files = HadoopFileSystem(spark, root)
        self._tag_lists = f"{root}/attribution.tags"
        self.tags: Sequence[str] = TAGS
        if latest_version := self._count_tag_lists():
            self.tags = json.loads(
                self._files.read_text(f"{self._tag_lists}/{latest_version}")
            )

    @property
    def attribution(self) -> MonthTable:
        """The first-touch attribution table, with a column for each of the warehouse's `tags`."""
        schema = build_attribution_schema(self.tags)
        return MonthTable(self.spark, f"{self.root}/attribution", schema, "visited_at")

    @property
    def tables(self) -> tuple[Table, ...]:
        return self.event, self.event_sequence, self.event_metrics, self.attribution

    def adopt_tags(self, tags: Sequence[str]) -> None:
        """Persist a new list of campaign tags for attribution in this and all later jobs."""
        self.tags = list(tags)
        path = f"{self._tag_lists}/{self._count_tag_lists() + 1}"
        self._files.create_text(path, json.dumps(self.tags))

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, creating any missing tables.

        If `root` is omitted, create a scratch warehouse in a new directory.
        """
        warehouse = cls(spark, resolve_storage_root(spark, root))
        warehouse._declare_columns()
        for table in (*warehouse.tables, warehouse.set_aside):
            table.create()
        return warehouse

    def set_aside_by(self, merge_id: str) -> Table:
        """Return a merge's quarantine table. Merges do not overwrite days, so each has its own."""
        return Table(
            self.spark,
            f"{self.root}/set_aside/merges/{merge_id}",
            QUARANTINED_EVENT_SCHEMA,
            "created_at",
        )

    def side_tables(self) -> list[Table]:
        """Return the archive and quarantine tables, which hold events not in the event table."""
        names = self._files.names_in(f"{self.root}/set_aside/merges")
        merge_ids = dict.fromkeys(name.removesuffix(".changes") for name in names)
        return [self.archive, self.set_aside, *map(self.set_aside_by, merge_ids)]

    def import_stored(self, data_dir: str, *tables: Table) -> None:
        """Seed `tables` (all by default) from a previous warehouse's exports in `data_dir`.

        Tables that have already been written or have no export are skipped.
        """

        def seed_table(table: Table) -> None:
            input_name = STORED_INPUTS.get(table.name)
            if (
                input_name
                and table.is_unwritten()
                and has_input(self.spark, data_dir, input_name)
            ):
                export_df = read_input(self.spark, data_dir, input_name)
                table.overwrite(export_df.withColumnRenamed("metric_date", "date"))

        run_concurrently(
            self.spark, *(partial(seed_table, table) for table in tables or self.tables)
        )

    def register(self, database: str | None = None) -> str:
        """Register the tables in the session catalog for SQL access, and recover new partitions.

        Returns the database name, which is generated if not provided.
        """
        database = database or f"footfall_{uuid4().hex}"
        root = self._files.absolute(self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/catalog'"
        )
        for table in self.tables:
            name = f"`{database}`.{table.name}"
            is_partitioned = isinstance(table, PartitionedTable)
            columns = ", ".join(_column_definitions(table.schema))
            partition_ddl = (
                f"PARTITIONED BY ({_format_column_ddl(table.folder)})"
                if is_partitioned
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_ddl} "
                f"LOCATION '{root}/{table.name}'"
            )
            if is_partitioned:
                self.spark.catalog.recoverPartitions(name)
            self.spark.catalog.refreshTable(name)
        return database

    def snapshot(self) -> DataFrame:
        """Union the four tables into one DataFrame, filling missing columns with nulls."""
        dfs = (
            table.read().withColumn("table_name", F.lit(table.name))
            for table in self.tables
        )
        return union_all(*dfs).select(*SNAPSHOT_COLUMNS, *self.tags)

    def _count_tag_lists(self) -> int:
        return sum(map(str.isdigit, self._files.names_in(self._tag_lists)))

    def _declare_columns(self) -> None:
        """Persist the table schemas on first use, or raise if they differ from the stored ones."""
        schemas = {table.name: table.schema for table in self.tables}
        # Tag changes are versioned separately by `adopt_tags`.
        schemas[self.attribution.name] = build_attribution_schema(TAGS)
        expected = {
            name: list(_column_definitions(schema)) for name, schema in schemas.items()
        }
        fs, path = self._files, f"{self.root}/tables.json"
        if not fs.exists(path):
            fs.create_text(path, json.dumps(expected, indent=2))
        elif json.loads(fs.read_text(path)) != expected:
            raise ValueError(
                f"the tables in {path} have other columns than this version writes"
            )


def _format_column_ddl(field: StructField) -> str:
    return f"`{field.name}` {field.dataType.simpleString()}"


def _column_definitions(schema: StructType) -> Iterator[str]:
    for field in schema:
        not_null = "" if field.nullable else " NOT NULL"
        default = (
            f" DEFAULT {field.metadata['default']}"
            if "default" in field.metadata
            else ""
        )
        yield f"{_format_column_ddl(field)}{not_null}{default}"
