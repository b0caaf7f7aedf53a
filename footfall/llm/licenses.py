"""Licence detection by looking up the digests of canonical texts.

A text matches only if it equals a known licence after normalization, which ignores differences that
never affect the terms: case, whitespace, punctuation, list numbers, copyright lines, equivalent
spellings and the owner's name in clauses that allow one. Changing any other word prevents a match.
In addition to the whole document, each block and line is looked up separately to detect file
headers and one-line notices.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, let
from footfall.llm.columns import or_empty
from footfall.llm.license_texts import DIGESTS, known_texts
from footfall.operators.skew import lookup
from footfall.scratch import materialize
from footfall.session import create_literal_df

# Word stems that are interchangeable in a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Clauses of short licences that name the owner, mapped to their canonical wording.
_NO_ENDORSEMENT = "the name of the holder may not be used to endorse"
OWNER_CLAUSES = {
    "as is and OWNER disclaims all warranties": "as is and the holder disclaims all warranties",
    "in no event shall OWNER be liable": "in no event shall the holder be liable",
    "neither the name of OWNER nor the names of its contributors may be used to endorse": (
        _NO_ENDORSEMENT
    ),
    "software is provided by OWNER as is": "software is provided by the holder as is",
    "the name of OWNER may not be used to endorse": _NO_ENDORSEMENT,
}
# An owner name is up to ten words, excluding any that could introduce a condition.
_OWNER = (
    r"(?:(?!(?:but|except|if|must|not|only|provided|shall|unless)\s)\S++\s++){1,10}?"
)

_LINE_PREFIX = r"[^\p{L}\p{N}\n]*"
# After a line-initial "copyright", these words indicate licence terms rather than a copyright line.
_COPYRIGHT_CLAUSE_WORDS = (
    "and|disclaimer|holder|in|interest|law|licen|notice|on|or|owner|statement|to|treaty"
)
_COPYRIGHT_LINE = (
    rf"(?:copyright(?: (?!(?:{_COPYRIGHT_CLAUSE_WORDS})(?:s|[cs]e|ship)?\b)|[(©])"
    r"|(?:(?<=\()c\)|(?<=© ?)) ?\d{4})"
    rf"[^\n]*(?:\n{_LINE_PREFIX}all rights reserved)?"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)] "
_IGNORED_LINE_START = rf"\n{_LINE_PREFIX}+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_BLANK_LINE = r"\n[ \t\r]*+\n"


def canonical_digest(text: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the whole text's canonical form, or null if that form is empty."""
    return _digest(F.array_join(_canonical_blocks(text), ""))


def license_catalogue(texts: DataFrame) -> DataFrame:
    """Build a (`digest`, `license`) lookup table from rows with a `license` name and its `text`."""
    return texts.select(canonical_digest("text").alias("digest"), "license").dropna()


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return a catalogue of common open licences, including their headers and one-line notices."""
    texts = create_literal_df(spark, known_texts(), "license string, text string")
    precomputed_digests = create_literal_df(
        spark, DIGESTS.items(), "digest string, license string"
    )
    return license_catalogue(texts).unionByName(precomputed_digests)


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with the sorted `licenses` found in its `text`, if any.

    `is_license` is true if the whole document matches a licence. Null and empty texts match
    nothing. Rows with the same id, including null, are aggregated together. The catalogue is
    broadcast only if it fits the session's broadcast threshold, in which case only ids and licence
    names are shuffled.
    """

    def compute_digests(blocks: Column) -> Column:
        lines = F.flatten(F.transform(blocks, lambda block: F.split(block, "\n")))
        units = F.concat(F.array(F.array_join(blocks, "\n")), blocks, lines)
        return F.transform(F.array_distinct(units), _digest)

    unit_digests = docs.select(
        "doc_id",
        F.posexplode(let(_canonical_blocks("text"), compute_digests)).alias(
            "unit", "digest"
        ),
    )
    known_digests = materialize(catalogue.select("digest", "license"))
    return (
        lookup(unit_digests, known_digests, ["digest"], "left")
        .filter("unit = 0 OR license IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.expr("bool_or(unit = 0 AND license IS NOT NULL) AS is_license"),
        )
    )


def _canonical_blocks(text: ColumnOrName) -> Column:
    """Split text on blank lines and normalize each block to letters, digits and newlines."""

    def canonicalize(block: Column) -> Column:
        lines = F.regexp_replace(
            F.concat(F.lit("\n"), F.lower(block)), _IGNORED_LINE_START, "\n"
        )
        expanded = F.replace(lines, F.lit("&"), F.lit("and"))
        cleaned = F.regexp_replace(expanded, r"[^a-z \n\p{L}\p{N}]+", "")
        return F.replace(
            let(let(cleaned, _normalize_spelling), _normalize_owner_clauses), F.lit(" ")
        )

    return F.transform(F.split(or_empty(text), _BLANK_LINE), canonicalize)


def _normalize_spelling(text: Column) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )


def _normalize_owner_clauses(text: Column) -> Column:
    """Normalize `OWNER_CLAUSES`. A keyword prefilter lets most blocks skip the regexes."""
    normalized, has_keyword = text, F.lit(False)
    for clause, replacement in OWNER_CLAUSES.items():
        pattern = clause.replace("OWNER ", _OWNER).replace(" ", r"\s++")
        normalized = F.regexp_replace(normalized, pattern, replacement)
        has_keyword |= text.contains(max(clause.split(), key=len))
    return F.when(has_keyword, normalized).otherwise(text)


def _digest(canonical: Column) -> Column:
    joined = F.replace(canonical, F.lit("\n"))
    return let(joined, lambda text: F.when(text != "", F.sha2(text, 256)))
