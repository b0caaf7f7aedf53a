"""All documents in these tests are synthetic, as is the access token in one of them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import documents, generate_text, with_clashing_columns

LONG = generate_text("long", 5000)
PASSAGE = generate_text("passage", 70)
TOKEN = "5f0c9b1e7a42d6830b9e4c1a7d25f8e6039cb7a1"
TEXTS = [
    LONG,
    f"{generate_text(1, 60)}\n{PASSAGE}",
    None,
    "too short",
    LONG.upper(),
    f"{PASSAGE}\n{generate_text(5, 60)}",
    PASSAGE,
    f'{generate_text(7, 40)} token = "{TOKEN}"',
]


def table(spark, texts):
    null_string = F.lit(None).cast("string")
    columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return with_clashing_columns(documents(spark, texts).withColumns(columns))


def test_each_stage_returns_expected_rows_and_preserves_schema(spark):
    docs, ids_by_stage = table(spark, TEXTS), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage == [
        [0, 1, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 5, 7],
        [0, 1, 5, 7],
    ]
    expected_texts = [
        LONG,
        TEXTS[1],
        generate_text(5, 60),
        TEXTS[7].replace(TOKEN, "[SECRET]"),
    ]
    actual = collect_sorted_rows(docs, "doc_id", "text", "n_chars", "kept")
    assert [row[1:] for row in actual] == [
        (text, len(text), "mine") for text in expected_texts
    ]


@pytest.mark.parametrize(
    "texts, packed_ids", [(TEXTS, [0, 1, 5, 7]), ([None], []), ([], [])]
)
def test_run_packs_retained_documents_with_duplicate_input_rows(
    spark, tmp_path, texts, packed_ids
):
    docs = table(spark, texts)
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(chunks.filter("piece = 0"), "doc_id")
    ] == sorted(packed_ids * 2)
