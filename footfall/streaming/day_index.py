"""Secondary index for finding the day partitions that contain given keys without a table scan."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from footfall.functions.times import utc_date
from footfall.sources.tables import BucketTable

_INDEX_ENTRY_SCHEMA = StructType(
    [StructField("key", StringType()), StructField("day", DateType())]
)


class DayIndex:
    """Hash-bucketed index from each value of `key` to its `created_at` dates.

    The index is append-only, and entries are written before their rows. Stale or duplicate entries
    can cause extra partition reads but never a missed partition. A bucket with more than
    `most_writes` appends is compacted and deduplicated so that small files do not accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, most_writes: int = 16):
        self._key, self._most_writes = key, most_writes
        self._table = BucketTable(spark, path, _INDEX_ENTRY_SCHEMA, "key", is_thin=True)
        self._table.create()

    def add(self, df: DataFrame) -> None:
        self._table.append(df.select(self._keys(), utc_date().alias("day")).distinct())
        if buckets := self._table.fragmented_buckets(self._most_writes):
            self._table.rewrite(self._table.read(buckets).distinct(), buckets)

    def days_with(self, df: DataFrame) -> list[date]:
        """Return the days that may contain any key in `df`."""
        return _collect_days(self._entries(df))

    def days_around(self, df: DataFrame, lead_in: int) -> list[date]:
        """Return each key's indexed days from its earliest day in `df` onward.

        Up to `lead_in` preceding indexed days per key are included as a lookback.
        """
        latest_first = Window.partitionBy("key").orderBy(F.desc("day"))
        earlier_days = F.count_if(F.expr("day < first_day")).over(latest_first)
        entries = self._entries(df).distinct().withColumn("earlier_days", earlier_days)
        return _collect_days(entries.filter(f"earlier_days <= {lead_in}"))

    def _keys(self) -> Column:
        return F.col(self._key).alias("key")

    def _entries(self, df: DataFrame) -> DataFrame:
        keys = df.groupBy(self._keys()).agg(F.min(utc_date()).alias("first_day"))
        buckets = self._table.buckets_of(df.select(self._keys()))
        return self._table.read(buckets).join(keys, "key")


def _collect_days(entries: DataFrame) -> list[date]:
    return sorted(day for (day,) in entries.select("day").distinct().collect())
