"""Main-text extraction using per-host wrappers (page templates) inferred from all of a host's pages.

Pages are read twice: once to infer the wrappers and once to apply them. Inference shuffles only
partial wrappers, and merges those of a large host across many tasks before a final single-task
merge. Only pages of hosts with multiple wrappers are read a third time, to select their wrapper.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.article import extract_article_text
from footfall.llm.columns import or_empty, utf8
from footfall.llm.copies import sketch
from footfall.llm.markup import CONTAINER_TAGS, parse_page, tag_of
from footfall.llm.wrappers import (
    Term,
    fill,
    from_json,
    generalise,
    to_json,
    with_sketches,
)
from footfall.operators.skew import lookup
from footfall.scratch import materialize

_PARTIAL_WRAPPER_SCHEMA = "host string, layout string, shape long, wrapper string"
_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "wrapper": pa.string(), "layouts": pa.string()}
)
# Shards per host in the first merge stage. Fixed so that the inferred wrappers are deterministic.
_NUM_SHARDS = 64
# Layouts sort by this many leading containers, which keeps variants of a layout adjacent.
_LEADING_CONTAINERS = 8
_PAGES_PER_BATCH = 1000
_WRAPPER_CACHE_SIZE = 256


def infer_wrappers(pages: DataFrame, max_terms: int = 2000) -> DataFrame:
    """Infer wrappers from `url` and `html`, returning one row per `host` and JSON `wrapper`.

    Each page contributes to exactly one wrapper, shared by all pages with the same layout
    (container nesting). A layout starts a new wrapper if merging it would grow the current one
    beyond both `max_terms` and twice its largest layout. These overflow wrappers list their
    `layouts`; the column is null for a host's first wrapper.

    Pages with the same shape are merged first. Shapes and layouts are then aligned in a fixed
    order, independent of partitioning. URLs without a host are grouped under the empty string.
    """

    def repartition_and_sort(partials: DataFrame, *keys: str) -> DataFrame:
        return partials.repartition(*keys).sortWithinPartitions(
            *keys, "layout", "shape"
        )

    def merge_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (
            {
                "host": host,
                "layout": layout,
                "shape": shard,
                "wrapper": to_json(_merge_partial_wrappers(group)),
            }
            for (host, shard, layout), group in _group_consecutive_rows(
                batches, "host", "share", "layout"
            )
        )
        for rows in batched(merged, _WRAPPER_CACHE_SIZE):
            yield pa.RecordBatch.from_pylist(list(rows))

    def merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (
            {
                "host": host,
                "wrapper": to_json(wrapper),
                "layouts": " ".join(layouts) if i else None,
            }
            for host, group in _group_consecutive_rows(batches, "host")
            for i, (wrapper, layouts) in enumerate(
                _pack_host_wrappers(group, max_terms)
            )
        )
        for rows in batched(merged, _WRAPPER_CACHE_SIZE):
            yield pa.RecordBatch.from_pylist(list(rows), _WRAPPER_SCHEMA)

    shapes = pages.select(_host(), utf8("html").alias("html")).mapInArrow(
        _build_partial_wrappers, _PARTIAL_WRAPPER_SCHEMA
    )
    shapes = shapes.withColumn("share", F.col("shape") % _NUM_SHARDS)
    shards = repartition_and_sort(shapes, "host", "share").mapInArrow(
        merge_by_shard, _PARTIAL_WRAPPER_SCHEMA
    )
    return repartition_and_sort(shards, "host").mapInArrow(
        merge_by_host, from_arrow_schema(_WRAPPER_SCHEMA)
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract each page's article, returning `page_id`, `url`, `text` and `n_chars`.

    Text blocks are joined with newlines in page order. Null HTML or a page without an article
    yields empty text, and duplicate rows are preserved. Pass `wrappers` from an earlier crawl to
    skip inference; a page whose host has none is used as its own wrapper. Wrappers are broadcast
    only if they fit the session's broadcast threshold; otherwise large hosts are salted.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages))

    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(from_json)
        texts = []
        for source, wrapper_json in zip(html, wrapper):
            page, blocks = _parse_html(source)
            filled = (
                fill(load_wrapper(wrapper_json.as_py()), page)
                if wrapper_json.is_valid
                else page
            )
            texts.append(extract_article_text(filled, blocks))
        return pa.array(texts, pa.string())

    pages_with_host = pages.select("page_id", "url", "html", _host())
    text = F.arrow_udf(extract, "string")(utf8("html"), "wrapper")
    return (
        _with_wrapper(pages_with_host, wrappers)
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _with_wrapper(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to the `wrapper` for its layout, falling back to its host's first wrapper."""
    overflow_wrappers = wrappers.where("layouts IS NOT NULL")
    if overflow_wrappers.isEmpty():
        return lookup(pages, wrappers.select("host", "wrapper"), ["host"], "left")

    def compute_layout_keys(html: pa.Array) -> pa.Array:
        keys = [
            _layout_key(_parse_html(source)[0]) if source.is_valid else None
            for source in html
        ]
        return pa.array(keys, pa.string())

    wrapper_name = F.substring_index(or_empty("layouts"), " ", 1).alias("name")
    layout_lookup = overflow_wrappers.select("host", wrapper_name, "layouts")
    layout_lookup = layout_lookup.select(
        "host", "name", F.explode(F.split("layouts", " ")).alias("layout")
    )
    split_hosts = overflow_wrappers.select(
        "host", F.lit(True).alias("is_split")
    ).distinct()
    layout = F.arrow_udf(compute_layout_keys, "string")(
        F.when(F.col("is_split"), utf8("html"))
    )
    flagged_pages = lookup(pages, split_hosts, ["host"], "left")
    pages_with_layout = materialize(
        flagged_pages.withColumn("layout", F.coalesce(layout, F.lit("")))
    )
    keyed_pages = lookup(
        pages_with_layout, layout_lookup, ["host", "layout"], "left"
    ).fillna("", "name")
    return lookup(
        keyed_pages,
        wrappers.select("host", wrapper_name, "wrapper"),
        ["host", "name"],
        "left",
    )


def _host() -> Column:
    authority = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.regexp_extract(F.lower(or_empty("url")), authority, 1).alias("host")


def _parse_html(html: pa.Scalar) -> tuple[Term, list[str]]:
    return parse_page(html.as_py().decode(errors="replace"))


def _layout_key(page: Term) -> str:
    """Return a key for the page's container structure, ignoring text and repetition."""

    def hash_container_paths(parent: Term, parent_hash: int) -> Iterator[int]:
        for term in parent.body:
            if term.is_group:
                yield from hash_container_paths(term, parent_hash)
            elif tag_of(term) in CONTAINER_TAGS:
                child_hash = crc32(term.label.encode(), parent_hash)
                yield child_hash
                yield from hash_container_paths(term, child_hash)

    paths = [
        f"{path_hash:08x}" for path_hash in dict.fromkeys(hash_container_paths(page, 0))
    ]
    return f"{''.join(paths[:_LEADING_CONTAINERS])}-{crc32(''.join(sorted(paths)).encode()):08x}"


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build a partial wrapper for each group of pages with the same host and parsed expression."""
    for batch in batches:
        for rows in batched(
            zip(batch["host"].to_pylist(), batch["html"]), _PAGES_PER_BATCH
        ):
            pages_by_shape = defaultdict(list)
            for host, html in rows:
                page, blocks = _parse_html(html)
                page = with_sketches(
                    page, frozenset({sketch(extract_article_text(page, blocks))})
                )
                pages_by_shape[
                    host, _layout_key(page), crc32(str(page).encode())
                ].append(page)
            merged = {
                key: to_json(generalise(pages)) for key, pages in pages_by_shape.items()
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {"host": host, "layout": layout, "shape": shape, "wrapper": wrapper}
                    for (host, layout, shape), wrapper in merged.items()
                ]
            )


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
    )


def _merge_partial_wrappers(partials: Iterable[dict]) -> Term:
    """Incrementally merge the partial wrappers of one layout. Input must be sorted by shape."""

    def align(terms: Iterable[Term]) -> Term:
        return reduce(lambda left, right: generalise([left, right]), terms)

    shapes = groupby(partials, itemgetter("shape"))
    return align(
        align(from_json(row["wrapper"]) for row in group) for _, group in shapes
    )


def _pack_host_wrappers(
    partials: Iterable[dict], max_terms: int
) -> Iterator[tuple[Term, list[str]]]:
    """Yield (wrapper, layouts) pairs for one host. Input must be sorted by layout."""
    wrapper, layouts, max_layout_size = None, [], 0
    for layout, group in groupby(partials, itemgetter("layout")):
        layout_wrapper = _merge_partial_wrappers(group)
        candidate = generalise([wrapper, layout_wrapper]) if layouts else layout_wrapper
        max_layout_size = max(max_layout_size, layout_wrapper.size())
        if candidate.size() > max(max_terms, 2 * max_layout_size):
            yield with_sketches(wrapper, frozenset()), layouts
            candidate = layout_wrapper
            layouts = []
            max_layout_size = layout_wrapper.size()
        wrapper = candidate
        layouts.append(layout)
    yield with_sketches(wrapper, frozenset()), layouts
