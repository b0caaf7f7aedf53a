"""Test the queries against the sample tables."""

import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.plain_sql import load_statement
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.test_simhash import plain_simhash


@pytest.fixture(scope="module")
def texts(supplied) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            pq.read_table(Path(supplied, "documents.parquet")), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.repeated_word_counts]
)
def test_queries_match_reference_sql(spark, supplied, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(Path(supplied, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(load_statement(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, supplied), expected)


def test_tokenization_round_trips_every_document(spark, supplied, texts):
    actual = collect_sorted_rows(
        queries.tokenize_documents(spark, supplied), "doc_id", "round_trips"
    )
    assert actual == [(doc_id, True) for doc_id in texts]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, supplied, texts):
    actual = collect_sorted_rows(
        queries.simhash_groups(spark, supplied), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{plain_simhash(text):016x}") for doc_id, text in texts.items()
    ]


def test_detected_secrets_match_token_assignments(spark, supplied, texts):
    secrets_df = queries.secret_findings(spark, supplied).filter("is_secret")
    assert collect_sorted_rows(secrets_df, "doc_id", "start") == [
        (doc_id, match.end())
        for doc_id, text in texts.items()
        for match in re.finditer('(?i)token = "', text)
    ]


def test_detects_every_license_notice(spark, supplied, texts):
    licensed_df = queries.document_licenses(spark, supplied).filter(
        "size(licenses) > 0"
    )
    find_notice = re.compile(
        r"(?im)^(all rights reserved|.*(licensed|released) under .*)\W*$"
    ).search
    assert collect_sorted_rows(licensed_df, "doc_id") == [
        (doc_id,) for doc_id in texts if find_notice(texts[doc_id])
    ]


def test_page_texts_match_article_elements(spark, supplied):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_sorted_rows(
        pq.read_table(Path(supplied, "pages.parquet")), "page_id", "html"
    )
    actual = collect_sorted_rows(queries.page_texts(spark, supplied), "page_id", "text")
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]


def test_quality_bands_accept_documents_labelled_high_quality(spark, supplied):
    labels = queries.read_table(spark, supplied, "labels").filter("quality = 1")
    high_quality_df = (
        queries.document_quality(spark, supplied)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    assert collect_sorted_rows(high_quality_df.select("kept").distinct()) == [(True,)]


def test_packing_is_near_optimal_and_checksums_match(spark, supplied, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))
    ids_by_doc = {
        n: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for n, text in texts.items()
    }
    chunks = queries.packed_documents(spark, supplied).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= total_tokens / 2048 + 2
