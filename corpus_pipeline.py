"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve the input columns. Each
stage's output is checkpointed as Parquet in the shared directory, so losing an executor does not
recompute earlier stages. Empty input produces empty output, duplicate rows are treated
identically, and nulls in columns other than `text` are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.packing import pack_chunks
from footfall.llm.quality import with_quality
from footfall.llm.queries import (
    chunks_with_checksums,
    fit_bands_from_labels,
    read_table,
)
from footfall.llm.secret_examples import generate_synthetic_findings
from footfall.llm.secret_scan import SecretModel, redact_secrets
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.substrings import remove_repeats
from footfall.scratch import get_shared_dir, temporary_scratch
from footfall.sources.files import ScratchDirectory

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    If the data directory has a `labels` table, the bands are fitted to the documents labeled good.
    """
    _limit_arrow_batch_size(spark)
    bands_by_lang = fit_bands_from_labels(spark, docs, sf_dir)
    quality_df = with_quality(
        _nest_original_row(docs), by_lang=bands_by_lang, lang="original.lang"
    )
    return quality_df.filter("kept").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents this leaves blank."""
    deduped_df = remove_repeats(_nest_original_row(docs), min_words=50)
    return _restore_rows_with_updated_text(
        deduped_df.filter(r"n_removed = 0 OR text RLIKE '\\S'")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text without dropping any documents."""
    model = SecretModel.fit(generate_synthetic_findings(spark))
    return _restore_rows_with_updated_text(
        redact_secrets(_nest_original_row(docs), model, path="original.source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with its token ids and position in a packed sequence."""
    _limit_arrow_batch_size(spark)
    return pack_chunks(chunks_with_checksums(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, keeping only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchDirectory(
            spark, f"{get_shared_dir(spark)}/footfall/corpus/{name}"
        )
        with temporary_scratch(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(result_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at 4 MB unless it is already configured.

    Python workers retain the memory of their largest batch, which defaults to 64 MB of text.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest each row in an `original` struct so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def _restore_rows_with_updated_text(df: DataFrame) -> DataFrame:
    """Restore the original rows with the new text, recomputing `n_chars` where the text changed."""
    n_chars = F.expr("if(text <=> original.text, original.n_chars, length(text))")
    updated = (
        F.col("original").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return df.select(updated.alias("updated")).select("updated.*")
