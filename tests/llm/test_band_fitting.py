"""Tests for compression-ratio band fitting, using synthetic languages and low-quality text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.band_fitting import fit_bands
from footfall.llm.quality import QualityRules, compression_ratio, with_quality
from footfall.llm.queries import read_table
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import generate_text, with_clashing_columns

# All of these texts are between 2,048 and 4,095 bytes long.
GOOD_TEXTS = [generate_text(n_words, n_words) for n_words in range(440, 780, 4)]
TABLE_TEXT = generate_text("table", 450).replace(" ", " | ")


def create_corpus_df(spark, texts, lang="xx"):
    rows = [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def fitted(spark):
    docs = create_corpus_df(spark, GOOD_TEXTS)
    return fit_bands(docs, docs)


def test_band_center_matches_least_squares_fit(spark):
    texts = list({len(text): text for text in GOOD_TEXTS}.values())
    docs = create_corpus_df(spark, texts)
    ratios = [compression_ratio(text.encode()) for text in texts]
    linear_fit = np.polynomial.Polynomial.fit(np.log2(list(map(len, texts))), ratios, 1)
    lower_bound = fit_bands(docs, docs, deviations=0)["xx"].band_at(3000).low
    assert lower_bound == pytest.approx(linear_fit(np.log2(3000)), abs=1e-4)


def test_bands_narrow_near_fitted_lengths_for_all_languages(spark, fitted):
    def get_reasons(lang):
        scored_df = with_quality(
            create_corpus_df(spark, [generate_text("new", 600), TABLE_TEXT], lang),
            by_lang=fitted,
        )
        return [
            reason for _, reason in collect_sorted_rows(scored_df, "doc_id", "reason")
        ]

    assert get_reasons("xx") == [None, "repetitive"]
    assert get_reasons("yy") == get_reasons(None) == [None, "repetitive"]
    for n_bytes in (1500, 2047, 4096):
        assert (
            fitted["xx"].band_at(n_bytes).low
            > QualityRules().band_at(n_bytes).low + 0.1
        )
    for n_bytes in (20, 10**7):
        assert fitted["xx"].band_at(n_bytes) == pytest.approx(
            QualityRules().band_at(n_bytes)
        )


def test_duplicates_and_partitioning_do_not_change_bands(spark):
    texts = list({len(text): text for text in GOOD_TEXTS}.values())
    unique_df = create_corpus_df(spark, texts)
    duplicated_df = create_corpus_df(spark, texts + texts[:1] * 500).repartition(7)
    assert fit_bands(duplicated_df, duplicated_df.union(duplicated_df)) == fit_bands(
        unique_df, unique_df
    )


def test_fit_uses_every_good_document_in_large_corpus(spark):
    short_texts = (generate_text(seed, 25 + seed % 25) for seed in range(200))
    texts = list(
        {len(text): text for text in short_texts if 128 <= len(text) < 256}.values()
    )
    unique_df = create_corpus_df(spark, texts).select("doc_id", "text", "lang")
    copies = spark.range(len(texts), 300_000).select("id", F.lit(texts[0]), F.lit("xx"))
    duplicated_df = unique_df.union(copies)
    assert len(texts) > 20 and fit_bands(duplicated_df, duplicated_df) == fit_bands(
        unique_df, unique_df
    )


def test_bands_are_unchanged_when_ids_exceed_broadcast_threshold(
    spark, fitted, as_if_large
):
    docs = create_corpus_df(spark, [*GOOD_TEXTS, TABLE_TEXT, None])
    good_docs = create_corpus_df(spark, GOOD_TEXTS)
    assert (
        fit_bands(docs, good_docs.union(good_docs.filter("doc_id % 2 = 0"))) == fitted
    )


def test_handles_edge_case_rows_and_insufficient_examples(spark, fitted):
    docs = create_corpus_df(spark, [*GOOD_TEXTS, None, "", "a", "bb", "cc"], lang=None)
    docs = docs.union(
        create_corpus_df(spark, [TABLE_TEXT], lang=None).withColumn(
            "doc_id", F.lit(None)
        )
    )
    assert fit_bands(docs, docs) == {None: fitted["xx"]}
    assert fit_bands(docs, docs, max_examples=2) == {None: QualityRules()}
    assert fit_bands(docs, docs, max_examples=19)[None] not in (
        fitted["xx"],
        QualityRules(),
    )
    assert (
        fit_bands(docs, docs.limit(0))
        == fit_bands(create_corpus_df(spark, []), docs)
        == {}
    )


def test_rare_language_is_sampled_and_gets_its_own_band(spark):
    def generate_rare_text(seed, n_words):
        return generate_text(seed, n_words).replace("e", "eee")

    rare_docs = create_corpus_df(
        spark, [generate_rare_text(n, 400 + 10 * n) for n in range(5)], "yy"
    )
    common_docs = create_corpus_df(spark, GOOD_TEXTS * 100).withColumn(
        "doc_id", F.col("doc_id") + 5
    )
    by_lang = fit_bands(
        common_docs.union(rare_docs), common_docs.union(rare_docs), max_examples=40
    )
    assert set(by_lang) == {"xx", "yy"}
    new_docs = create_corpus_df(
        spark,
        [
            generate_rare_text("new", 420),
            generate_rare_text("table", 380).replace(" ", " | "),
        ],
        "yy",
    )
    assert collect_sorted_rows(
        with_quality(new_docs, by_lang=by_lang), "doc_id", "kept"
    ) == [(0, True), (1, False)]


def test_rejects_low_quality_and_keeps_prose_in_held_out_set(spark, supplied_large):
    docs, labels = (
        read_table(spark, supplied_large, name) for name in ("documents", "labels")
    )
    by_lang = fit_bands(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out_docs = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    scored_df = with_quality(held_out_docs, by_lang=by_lang).filter("NOT base_failed")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.4
