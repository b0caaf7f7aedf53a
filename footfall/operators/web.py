"""Parse web event metadata and extract campaign tags from query strings."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluated_once
from footfall.functions.json_text import if_string, unpack_members
from footfall.functions.query_string import campaign_tags, unpack_tags
from footfall.operators.skew import repartition_if_small
from footfall.schemas import EVENT_COLUMNS, TAGS

# Metadata members extracted as columns in a parsed web batch.
PARSED_MEMBERS = ("page_path", "page_search", "referrer", "locale", "user_id")


def member_column(member: str, tags: Collection[str] = TAGS) -> str:
    """Return a member's column name, prefixed if it collides with an event or tag column."""
    return f"metadata_{member}" if member in EVENT_COLUMNS or member in tags else member


def with_metadata(
    web_df: DataFrame, members: Sequence[str] = PARSED_MEMBERS
) -> DataFrame:
    """Add a string column for each of the given top-level members of `metadata`."""
    columns = {member_column(member): member for member in members}
    return web_df.select("*", unpack_members("metadata", columns))


def with_string_member(web_df: DataFrame, member: str) -> DataFrame:
    """Add a column for one `metadata` member, null unless its value is a JSON string."""
    column = member_column(member)
    return with_metadata(web_df, [member]).withColumn(
        column, if_string(column, "metadata", member)
    )


def with_tags(web_df: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Add a column per campaign tag, parsed from `page_search` if it is a string in `metadata`."""
    query_string = evaluated_once(
        if_string("page_search", "metadata", "page_search").alias("_search")
    )
    return (
        web_df.select("*", query_string)
        .select("*", unpack_tags("_search", tags))
        .drop("_search")
    )


def parse_web(web_df: DataFrame) -> DataFrame:
    """Add the default metadata columns and the six campaign tags without dropping any rows."""
    return with_tags(with_metadata(repartition_if_small(web_df)))


def prefilter_tagged(web_df: DataFrame) -> DataFrame:
    """Filter out rows that cannot contain a campaign tag, without parsing their JSON.

    JSON can only encode `utm_` literally or with escapes between U+0050 and U+007F.
    """
    metadata = F.col("metadata")
    is_escaped = metadata.contains("\\u00") & metadata.rlike(r"\\u00[5-7]")
    return repartition_if_small(web_df.filter(metadata.contains("utm_") | is_escaped))


def filter_tagged(parsed_df: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Keep parsed rows with at least one non-null tag. Empty strings count as present."""
    return parsed_df.dropna(how="all", subset=list(tags))


def find_tagged_visits(
    web_df: DataFrame, members: Sequence[str] = (), tags: Sequence[str] = TAGS
) -> DataFrame:
    """Return web events with any of `tags`, adding columns for those tags and extra `members`."""
    candidates_df = with_metadata(prefilter_tagged(web_df), ["page_search", *members])
    return filter_tagged(with_tags(candidates_df, tags), tags)


def tag_rows(web_df: DataFrame) -> DataFrame:
    """Explode events into one row per campaign tag, known or unknown, adding `tag` and `value`."""
    return (
        with_string_member(prefilter_tagged(web_df), "page_search")
        .select(*web_df.columns, F.inline(campaign_tags("page_search")))
        .select(*web_df.columns, F.col("param").alias("tag"), "value")
    )


def tag_values(web_df: DataFrame) -> DataFrame:
    """Unpivot the six campaign tags into (`tag`, `value`) rows, dropping nulls."""
    return find_tagged_visits(web_df).unpivot([], list(TAGS), "tag", "value").dropna()
