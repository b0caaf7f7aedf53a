"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

1. Select a representative suffix for every word window in one pass (see `suffix_tree`). A suffix
   whose first words occur in no other document cannot be part of a repeat and is dropped.
2. Deduplicate suffixes with identical contexts into one leaf, so copies do not grow the tree.
3. Extend prefixes until the leaves under each fit in memory (Mansour et al., "ERA", 2011).
4. Build each prefix's subtree from the actual words and read the repeats from its deep nodes.

Steps 1 to 3 shuffle about one short row for every 18 words. The texts are shuffled once, to join
the leaves that need their words, and that shuffle is reused to remove the repeats.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import let
from footfall.llm.columns import (
    WORD_PATTERN,
    apply_arrow_udf,
    temp_column_name,
    utf8,
    words,
)
from footfall.llm.suffix_tree import PREFIX_WORDS, select_suffixes, subtree_repeats
from footfall.operators.skew import detect_hot_keys, is_hot_key, lookup
from footfall.scratch import materialize
from footfall.session import get_parallelism

# Subtrees are capped at the average leaf count per task, but this size is not worth splitting.
_SMALL_SUBTREE = 200
_PATH_DIGITS = 2 * len(PREFIX_WORDS)

_DOC_KEY_COLUMNS = ["doc_id", "version"]
_LEAF_KEY_COLUMNS = ["path", "context"]
_SELECTED_SUFFIXES_SCHEMA = """
    path array<long>, context array<long>, start array<int>, length array<int>, lead array<int>
"""
_REPEAT_SPAN_SCHEMA = "path long, context long, skip int, n_words int, source_id long"


def repeated_passages(
    docs: DataFrame, min_words: int = 50, max_leaves: int = 20_000
) -> DataFrame:
    """Return the maximal passages `remove_repeats` would remove, as `doc_id`, `start` and `end`.

    Word offsets are zero-based and `end` is exclusive. `source_id` is the earliest document that
    contains a window of the passage.
    """
    passages = _find_repeated_passages(docs, min_words, max_leaves)
    return passages.select("doc_id", "start", "end", "source_id")


def remove_repeats(
    docs: DataFrame, min_words: int = 50, max_leaves: int = 20_000
) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also occurs under a smaller `doc_id`.

    Repeats are matched against the original input, and repeats within a single document are kept.
    Remaining words keep their trailing whitespace, and `n_removed` counts the removed words. Null
    texts and texts without repeats are returned unchanged. Rows that share an id are not
    deduplicated against each other, and rows with a null id are skipped. `max_leaves` limits the
    subtree size to bound task memory and does not affect the result.
    """
    *key_cols, text_col, spans_col = (
        temp_column_name() for _ in range(len(_DOC_KEY_COLUMNS) + 2)
    )
    by_doc = _find_repeated_passages(docs, min_words, max_leaves).groupBy(
        *_DOC_KEY_COLUMNS
    )
    spans = by_doc.agg(F.sort_array(F.collect_list(F.struct("start", "end"))))
    texts_with_spans = (
        _texts(docs)
        .join(spans, _DOC_KEY_COLUMNS, "left")
        .toDF(*key_cols, text_col, spans_col)
    )
    deduped_text = F.when(F.isnull(spans_col), F.col(text_col)).otherwise(
        _remove_spans(F.col(text_col), F.col(spans_col))
    )
    n_removed = F.aggregate(
        spans_col, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        docs.select("*", *_doc_key(key_cols))
        .join(texts_with_spans, key_cols)
        .withColumns(
            {
                "text": deduped_text,
                "n_removed": F.coalesce(n_removed, F.lit(0)).cast("long"),
            }
        )
        .drop(*key_cols, text_col, spans_col)
    )


def _doc_key(aliases: Sequence[str] = _DOC_KEY_COLUMNS) -> list[Column]:
    """Build a non-null (id, version) join key that distinguishes texts sharing an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [
        doc_id.alias(aliases[0]),
        F.xxhash64(F.isnull("doc_id"), "text").alias(aliases[1]),
    ]


def _texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts by document key. Spark reuses this shuffle wherever it recurs in a plan."""
    return docs.select(*_doc_key(), "text").dropDuplicates(_DOC_KEY_COLUMNS)


def _find_repeated_passages(
    docs: DataFrame, min_words: int, max_leaves: int
) -> DataFrame:
    suffixes = _shared_suffixes(docs, min_words)
    leaves = suffixes.groupBy(*_LEAF_KEY_COLUMNS).agg(
        F.min(F.struct(*_DOC_KEY_COLUMNS, "start", "length", "lead")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    leaves = materialize(leaves.select(*_LEAF_KEY_COLUMNS, "first.*", "last_id"))
    leaf_repeats = _find_leaf_repeats(leaves, _texts(docs), min_words, max_leaves)
    spans = (
        lookup(suffixes, leaf_repeats, _LEAF_KEY_COLUMNS)
        .filter("source_id < doc_id")
        .selectExpr(
            *_DOC_KEY_COLUMNS,
            "start + skip AS start",
            "start + skip + n_words AS end",
            "source_id",
        )
    )
    return _merge_spans(spans)


def _shared_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the selected suffixes whose path also occurs in another document."""

    def extract_suffixes(text: bytes) -> dict | None:
        doc_words = text.split()
        return (
            select_suffixes(doc_words, min_words)
            if len(doc_words) >= min_words
            else None
        )

    selected = docs.filter("doc_id IS NOT NULL").select(
        *_doc_key(),
        apply_arrow_udf(
            extract_suffixes, utf8("text"), _SELECTED_SUFFIXES_SCHEMA
        ).alias("elected"),
    )
    exploded = F.inline(F.arrays_zip(*selected.select("elected.*").columns))
    suffixes = materialize(
        selected.select(*_DOC_KEY_COLUMNS, "elected.*").select(
            *_DOC_KEY_COLUMNS, exploded
        )
    )
    # Extra suffixes are harmless, so those whose path is a hot key are kept without a shuffle.
    is_hot = is_hot_key(["path"], detect_hot_keys(suffixes, ["path"]))
    path_window = Window.partitionBy("path")
    is_shared = F.min("doc_id").over(path_window) < F.max("doc_id").over(path_window)
    shared = (
        suffixes.filter(~is_hot).withColumn("is_shared", is_shared).filter("is_shared")
    )
    return materialize(shared.drop("is_shared").union(suffixes.filter(is_hot)))


def _find_leaf_repeats(
    leaves: DataFrame, texts: DataFrame, min_words: int, max_leaves: int
) -> DataFrame:
    def find_repeats(subtree: pa.Table) -> pa.Table:
        return subtree_repeats(subtree, min_words)

    leaves_per_task = leaves.count() // get_parallelism(leaves.sparkSession)
    skewed_prefixes = _find_skewed_prefixes(
        leaves, min(max_leaves, max(leaves_per_task, _SMALL_SUBTREE))
    )
    leaves = _with_prefix(leaves, skewed_prefixes)
    subtrees = _with_words(leaves.filter("prefix IS NOT NULL"), texts).groupBy("prefix")
    repeats = subtrees.applyInArrow(find_repeats, _REPEAT_SPAN_SCHEMA)
    if skewed_prefixes.filter(F.length("prefix") == _PATH_DIGITS).isEmpty():
        return repeats
    skewed_leaves = _with_words(leaves.filter("prefix IS NULL"), texts)
    return repeats.unionByName(_repeats_at_full_depth(skewed_leaves, min_words))


def _prefixes() -> Column:
    """Return every byte prefix of a leaf's path in hex, shortest first."""
    path_hex = F.lpad(F.hex("path"), _PATH_DIGITS, "0")
    return F.array(
        *(path_hex.substr(1, size) for size in range(2, _PATH_DIGITS + 1, 2))
    )


def _find_skewed_prefixes(leaves: DataFrame, max_leaves: int) -> DataFrame:
    """Return the prefixes, of any length, with more than `max_leaves` leaves."""
    sizes = (
        leaves.select(F.explode(_prefixes()).alias("prefix")).groupBy("prefix").count()
    )
    return materialize(sizes.filter(f"count > {max_leaves}").select("prefix"))


def _with_prefix(leaves: DataFrame, skewed_prefixes: DataFrame) -> DataFrame:
    """Add each leaf's shortest non-skewed `prefix`, or null if all its prefixes are skewed."""
    path_prefixes = (
        leaves.select("path").distinct().withColumn("prefix", F.explode(_prefixes()))
    )
    skewed_counts = materialize(
        lookup(path_prefixes, skewed_prefixes, ["prefix"], "left_semi")
        .groupBy("path")
        .count()
    )
    first_unskewed = F.get(_prefixes(), F.zeroifnull("count").cast("int"))
    return lookup(leaves, skewed_counts, ["path"], "left").withColumn(
        "prefix", first_unskewed
    )


def _with_words(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Read each leaf's context from the first document containing it, splitting each text once."""
    leaf_cols = [*_LEAF_KEY_COLUMNS, "prefix", "lead", "last_id"]
    leaves_by_doc = leaves.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*leaf_cols, "start", "length")).alias("leaves")
    )

    def read_context(doc_words: Column, leaf: Column) -> Column:
        context = F.array_join(
            F.slice(doc_words, leaf["start"] + 1, leaf["length"]), " "
        )
        return F.struct(
            *(leaf[name].alias(name) for name in leaf_cols), context.alias("words")
        )

    contexts = let(
        words("text"),
        lambda doc_words: F.transform(
            "leaves", lambda leaf: read_context(doc_words, leaf)
        ),
    )
    return texts.join(leaves_by_doc, _DOC_KEY_COLUMNS).select(
        F.expr("doc_id AS first_id"), F.inline(contexts)
    )


def _repeats_at_full_depth(leaves: DataFrame, min_words: int) -> DataFrame:
    """Find repeats among leaves whose full path is skewed, e.g. at the edge of a common passage.

    Each window becomes its own suffix, with the whole window as its prefix. Such a subtree is a
    single deep node, so an aggregation finds its first document without collecting its leaves.
    """
    window_hash = (
        f"unhex(sha2(array_join(slice(words, skip + 1, {min_words}), ' '), 256))"
    )
    suffixes = (
        leaves.withColumn("words", F.split("words", " "))
        .withColumn("skip", F.expr(f"explode(sequence(0, size(words) - {min_words}))"))
        .withColumn("node", F.expr(window_hash))
        .withColumn(
            "salt", F.pmod("context", F.lit(get_parallelism(leaves.sparkSession)))
        )
    )
    sources = (
        suffixes.groupBy("node", "salt")
        .agg(F.min("first_id").alias("source_id"))
        .withColumn("source_id", F.min("source_id").over(Window.partitionBy("node")))
    )
    return (
        suffixes.join(sources, ["node", "salt"])
        .filter("source_id < last_id")
        .selectExpr(*_LEAF_KEY_COLUMNS, "skip", f"{min_words} AS n_words", "source_id")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*_DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(doc_window))
        .groupBy(*_DOC_KEY_COLUMNS, "passage")
        .agg(F.min("start"), F.max("end"), F.min("source_id"))
        .toDF(*_DOC_KEY_COLUMNS, "passage", "start", "end", "source_id")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted, disjoint word `spans`. Remaining words keep their trailing whitespace."""

    def join_remaining(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(tokens))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    return let(
        F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0), join_remaining
    )
