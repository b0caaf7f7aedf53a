"""Lenient URL query string parsing for real-world campaign links.

`parse_url` and a plain `url_decode` would corrupt real values: they truncate "R&D" at the
ampersand, turn "a+b" into "a b" and fail on "100%". Here an ampersand is a separator only when
followed by a key and an equals sign, and only well-formed percent escapes are decoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import (
    ColumnOrName,
    as_column,
    lookup_first,
    let,
    unpack,
)

# Unicode word characters: letters, digits and the underscore.
_WORD_CHARS = r"\p{L}\p{N}_"
_CONTAINS_TAG = rf"(^|[^{_WORD_CHARS}])utm_[{_WORD_CHARS}]+="
_SEPARATOR = rf"&(?=[{_WORD_CHARS}]+=)"
_TAG_PARAM = rf"^utm_[{_WORD_CHARS}]+(=|\z)"

_UNESCAPED_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# Java decodes an encoded surrogate as one U+FFFD, whereas Unicode recommends one per byte.
_SURROGATE_LEAD = r"(?i)%ED(?=%[AB][0-9A-F])"


def percent_decode(value: ColumnOrName) -> Column:
    """Percent-decode once as UTF-8, keeping `+` and unescaped `%`. Invalid bytes become U+FFFD."""
    escaped = F.regexp_replace(value, _UNESCAPED_PERCENT, "%25")
    escaped = F.regexp_replace(escaped, _SURROGATE_LEAD, "%FF")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def mentions_tag(query: ColumnOrName) -> Column:
    """Check if a query string contains a campaign tag of the form `utm_name=`; false for null."""
    query = as_column(query)
    return F.isnotnull(query) & query.contains("utm_") & query.rlike(_CONTAINS_TAG)


def pieces(query: ColumnOrName) -> Column:
    """Split a query string into raw `key=value` parameters, in order; null if it is empty."""
    body = F.regexp_replace(query, r"^\?", "")
    return F.when(~as_column(query).isin("", "?"), F.split(body, _SEPARATOR))


def is_tag(piece: ColumnOrName) -> Column:
    """Check if a raw parameter or bare key is a campaign tag (case-sensitive)."""
    return as_column(piece).rlike(_TAG_PARAM)


def piece_key(piece: ColumnOrName) -> Column:
    """Return the text before the first `=`. Keys are not decoded."""
    return F.substring_index(piece, "=", 1)


def param_raw_value(piece: ColumnOrName) -> Column:
    """Return the text after the first `=`, or an empty string if there is none."""
    return F.regexp_extract(piece, "(?s)=(.*)", 1)


def param_value(piece: ColumnOrName) -> Column:
    return percent_decode(param_raw_value(piece))


def extract_tag_params(query: ColumnOrName) -> Column:
    """Return all raw `utm_*` parameters, including unknown ones; null unless `mentions_tag`."""
    return F.when(mentions_tag(query), F.filter(pieces(query), is_tag))


def parameters(raw_params: Column) -> Column:
    """Parse raw parameters into an array of (position, param, value, is_first) structs.

    `is_first` is false if an earlier parameter has the same key.
    """

    def to_structs(params: Column, keys: Column) -> Column:
        return F.transform(
            params,
            lambda piece, index: F.struct(
                (index + 1).alias("position"),
                F.get(keys, index).alias("param"),
                param_value(piece).alias("value"),
                (F.array_position(keys, F.get(keys, index)) > index).alias("is_first"),
            ),
        )

    return let(
        raw_params,
        lambda params: let(
            F.transform(params, piece_key), lambda keys: to_structs(params, keys)
        ),
    )


def campaign_tags(query: ColumnOrName) -> Column:
    """Return campaign tags as `parameters` structs, keeping the first value of duplicate tags."""
    return F.filter(parameters(extract_tag_params(query)), lambda tag: tag["is_first"])


def unpack_tags(query: ColumnOrName, tags: Sequence[str]) -> Column:
    """Extract each tag's first value, or null, into its own column, for use in `select`."""
    pairs = F.transform(
        extract_tag_params(query),
        lambda piece: F.struct(
            piece_key(piece).alias("key"), param_value(piece).alias("value")
        ),
    )

    def to_tag_struct(tag_pairs: Column) -> Column:
        keys = tag_pairs["key"]
        values = tag_pairs["value"]
        return F.struct(*(lookup_first(keys, values, tag).alias(tag) for tag in tags))

    return unpack(pairs, to_tag_struct)
