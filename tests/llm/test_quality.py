"""All low-quality texts in these tests are synthetic."""

import random
import re
from base64 import encodebytes

import pytest

from footfall.llm.license_texts import TEXTS
from footfall.llm.quality import Band, QualityRules, with_quality
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words, lines = split_words(text), text.split("\n")
    ngrams = [words[n : n + 5] for n in range(len(words) - 4)]
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def get_rejection_reasons(spark, texts, rules=QualityRules()):
    results = collect_sorted_rows(
        with_quality(documents(spark, texts), rules), "doc_id", "kept", "reason"
    )
    assert all(is_kept == (reason is None) for _, is_kept, reason in results)
    return [reason for _, _, reason in results]


def random_base64(n_bytes):
    return encodebytes(random.Random(0).randbytes(n_bytes)).decode()


def make_log_lines(count):
    return "\n".join(f"request {n} served successfully" for n in range(count))


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \r\n",
        "é\U0001f33b",
        "#|",
        "\x0b",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts[: 3 + n % 9], k=n)) for n in range(200)]
    actual = collect_sorted_rows(
        with_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in actual] == list(map(plain_counts, texts))


def test_prose_of_varying_length_passes_quality_filter(spark):
    texts = [
        generate_text(size, size) for size in (10, 30, 100, 300, 1000, 10_000, 300_000)
    ]
    assert set(
        get_rejection_reasons(
            spark, [*texts, TEXTS["MIT"], TEXTS["ISC"], TEXTS["Apache-2.0"]]
        )
    ) == {None}


def test_low_quality_texts_get_expected_rejection_reasons(spark):
    expected = {
        "nine words are one too few for a document": "too_few_words",
        "round and round it goes " * 5: "repeated_words",
        make_log_lines(40): "repetitive",
        random_base64(3000): "incompressible",
        f"{generate_text(0, 2000)}\n{make_log_lines(300)}": "odd_chunks",
        f"{generate_text(0, 2000)}\n{random_base64(7000)}": "odd_chunks",
        f"{generate_text(0, 9000)}\n{random_base64(2000)}": None,
    }
    assert get_rejection_reasons(spark, expected) == list(expected.values())


def test_thresholds_depend_on_document_length(spark):
    rules = QualityRules(bands=(Band(100, 0.0, 2.0), Band(10_000, 0.9, 1.0)))
    assert rules.band_at(1000) == pytest.approx((1000, 0.45, 1.5))
    assert get_rejection_reasons(
        spark, [generate_text(0, 20), generate_text(0, 3000)], rules
    ) == [None, "repetitive"]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [(None, None), (1, ""), (2, generate_text(0, 50)), (2, generate_text(0, 50))]
    quality_df = with_quality(with_clashing_columns(create_documents_df(spark, rows)))
    assert collect_sorted_rows(
        quality_df, "doc_id", "n_words", "kept", "odd.`name"
    ) == [
        (None, 0, False, "mine"),
        (1, 0, False, "mine"),
        (2, 50, True, "mine"),
        (2, 50, True, "mine"),
    ]
    assert with_quality(documents(spark, [])).isEmpty()
