"""All copyright holders in these tests are fictional."""

import textwrap
from hashlib import sha256

import pytest

from footfall.llm.license_texts import TEXTS
from footfall.llm.licenses import (
    canonical_digest,
    common_licenses,
    license_catalogue,
    scan_licenses,
)
from footfall.scratch import materialize
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def catalogue(spark):
    return materialize(common_licenses(spark))


def collect_license_matches(spark, catalogue, texts):
    return [
        row[1:]
        for row in collect_sorted_rows(
            scan_licenses(documents(spark, texts), catalogue)
        )
    ]


def test_canonical_digest_hashes_normalized_text(spark):
    text = """ * Copyright (C) 2020-2024 Ann Example
               * All rights reserved.
               © 1999 Someone Else

               1. The LICENCE & the sub-licence, whilst valid (https://x.example), are
               copyright notices of the Copyright Owner. Größe 2.0"""
    canonical = "thelicenseandthesublicensewhilevalidhttpxexampleare"
    canonical += "copyrightnoticesofthecopyrightholdergröße20"
    digests = (
        documents(spark, [text, " --- ", None])
        .select(canonical_digest("text"))
        .collect()
    )
    assert [digest for (digest,) in digests] == [
        sha256(canonical.encode()).hexdigest(),
        None,
        None,
    ]


def test_license_digests_are_unique(catalogue):
    assert catalogue.distinct().groupBy("digest").count().filter("count > 1").isEmpty()


def test_reformatted_licenses_match_as_whole_documents(spark, catalogue):
    def reformat(text):
        paragraphs = (textwrap.fill(part.strip(), 57) for part in text.split("\n\n"))
        body = (
            "\r\n\r\n".join(paragraphs).replace("license", "licence").replace('"', "“")
        )
        return (
            f"Copyright (c) 2031 Made-Up Ltd.\nAll rights reserved.\n\n{body.upper()}\n"
        )

    matches = collect_license_matches(spark, catalogue, map(reformat, TEXTS.values()))
    assert matches == [([name], True) for name in TEXTS]


def test_matches_clauses_with_custom_copyright_holder(spark, catalogue):
    bsd = TEXTS["BSD-3-Clause"]
    clause = (
        "Neither the name of the copyright holder nor the names of its contributors may"
    )
    texts = [
        bsd.replace(
            "name of the copyright holder", "name of Müller &\nDaughters, Inc."
        ),
        bsd.replace("COPYRIGHT HOLDERS", "TRUSTEES").replace(
            "COPYRIGHT HOLDER", "TRUSTEES"
        ),
        bsd.replace(clause, "The name of Ann Example may not"),
        TEXTS["ISC"]
        .replace("THE AUTHOR", "MADE-UP LTD.")
        .replace("THE\nAUTHOR", "MADE-UP LTD."),
        TEXTS["MIT"].replace("THE AUTHORS OR COPYRIGHT HOLDERS", "ANN EXAMPLE"),
    ]
    names = ["BSD-3-Clause"] * 3 + ["ISC", "MIT"]
    assert collect_license_matches(spark, catalogue, texts) == [
        ([name], True) for name in names
    ]


def test_changed_terms_do_not_match(spark, catalogue):
    mit = TEXTS["MIT"]
    texts = [
        mit.replace("free of charge", "for a fee"),
        mit.strip() + " The Software shall be used for Good.",
        mit[:-40],
        mit.replace("HOLDERS BE LIABLE", "HOLDERS, UNLESS PAID, BE LIABLE"),
        mit.replace("HOLDERS BE LIABLE", f"HOLDERS {generate_text(0, 20)} BE LIABLE"),
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
    ]
    assert collect_license_matches(spark, catalogue, texts) == [([], False)] * len(
        texts
    )


def test_detects_headers_and_notices_inside_documents(spark, catalogue):
    header = f"# Copyright 2031 X\n{TEXTS['Apache-2.0']}".replace("\n", "\n# ") + "\n"
    notices = f"{generate_text(0, 60_000)}\nLicensed under CC BY-NC 4.0.\nAll rights reserved.\nThe end"
    assert collect_license_matches(
        spark, catalogue, [f"{header}\nimport os\n", notices]
    ) == [
        (["Apache-2.0"], False),
        (["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], False),
    ]


def test_custom_catalogue_without_broadcast_handles_edge_case_rows(spark, as_if_large):
    custom_licenses = [
        ("Own-1.0", "Do as you like."),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    catalogue = license_catalogue(
        create_literal_df(spark, custom_licenses, "license string, text string")
    )
    rows = [
        (None, None),
        (-2, ""),
        (-1, "x"),
        (-1, "x"),
        *enumerate(["DO AS YOU LIKE"] * 99),
    ]
    result_df = scan_licenses(
        with_clashing_columns(create_documents_df(spark, rows)), catalogue
    )
    unmatched = [(doc_id, [], False) for doc_id in (None, -2, -1)]
    assert collect_sorted_rows(result_df) == unmatched + [
        (n, ["Own-1.0"], True) for n in range(99)
    ]
    assert scan_licenses(documents(spark, []), catalogue).isEmpty()
