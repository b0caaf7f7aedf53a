"""Feed payload profiling: record fields, JSON members and query-string parameters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import payload
from footfall.functions.json_text import to_number
from footfall.functions.query_string import parameters, pieces
from footfall.functions.times import utc_date
from footfall.operators.pages import explode_page_records
from footfall.operators.payloads import explode_json_members
from footfall.operators.records import explode_record_fields
from footfall.operators.skew import lookup, repartition_if_small
from footfall.operators.web import tag_rows, tag_values, with_string_member
from footfall.schemas import EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.inputs import read_events, read_pages, read_web


def record_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's fields, counting case variants and flagging those kept during landing."""
    return (
        explode_record_fields(explode_page_records(read_pages(spark, data_dir)))
        .groupBy("feed", "fetch_day", "name", "value_type")
        .count()
        .groupBy("feed", "fetch_day", F.lower("name").alias("field_name"))
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("name").alias("spellings"),
            F.expr("sum(if(value_type = 'null', count, 0)) AS null_values"),
            F.expr(
                "sum(if(value_type IN ('null', 'string'), 0, count)) AS non_text_values"
            ),
        )
        .withColumn("kept", F.col("field_name").isin(*EVENT_COLUMNS))
    )


def flatten_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON of web and app events into one typed row per top-level member."""

    def get_value_if_type(*value_types: str) -> Column:
        return F.when(F.col("value_type").isin(*value_types), F.col("value"))

    return (
        explode_json_members(read_events(spark, data_dir), payload(), ["feed", "id"])
        .filter("member IS NOT NULL")
        .select(
            "feed",
            "id",
            "member",
            "value_type",
            get_value_if_type("string").alias("string_value"),
            to_number(get_value_if_type("number")).alias("number_value"),
            (get_value_if_type("boolean") == "true").alias("boolean_value"),
            get_value_if_type("object", "array").alias("json_value"),
        )
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: when JSON members appear, disappear or change type."""
    events = read_events(spark, data_dir).withColumn("date", utc_date())
    members = explode_json_members(events, payload(), ["feed", "date"])
    member_stats = materialize(
        members.groupBy("feed", "member", "value_type").agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days_seen"),
            F.expr("count_if(member_no = 0) AS objects_opened"),
        )
    )
    object_counts = member_stats.groupBy("feed").agg(
        F.sum("objects_opened").alias("objects")
    )
    member_window = Window.partitionBy("feed", "member")
    type_count = F.count_if(F.col("value_type") != "null").over(member_window)
    return (
        member_stats.filter("member IS NOT NULL")
        .join(F.broadcast(object_counts), "feed")  # Safe to broadcast: one row per feed
        .withColumns(
            {"share": F.expr("row_count / objects"), "mixed_types": type_count > 1}
        )
        .drop("objects_opened", "objects")
    )


def query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each web query string into ordered, URL-decoded parameters."""
    query_strings = with_string_member(
        repartition_if_small(read_web(spark, data_dir)), "page_search"
    )
    return query_strings.select("id", F.inline(parameters(pieces("page_search"))))


def utm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all UTM tags, including unrecognized ones, as one row per web event and tag."""
    return tag_rows(read_web(spark, data_dir)).select(
        "id", "created_at", "tag", "value"
    )


def utm_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UTM values that split a campaign by differing only in case, `+` or untrimmed spaces."""
    value_counts = materialize(
        tag_values(read_web(spark, data_dir))
        .groupBy("tag", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", F.expr("lower(trim(replace(value, '+', ' ')))"))
    )
    inconsistent_values = (
        value_counts.groupBy("tag", "folded")
        .agg(
            F.expr("min(struct(-row_count, value)).value AS usual_value"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    variants = lookup(value_counts, inconsistent_values, ["tag", "folded"])
    return variants.select("tag", "value", "folded", "row_count", "usual_value")
