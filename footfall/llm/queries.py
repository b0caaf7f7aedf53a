"""Queries that run each operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import unigram
from footfall.llm.band_fitting import fit_bands
from footfall.llm.columns import words
from footfall.llm.hamming_search import nearest_codes, sign_code
from footfall.llm.html_text import extract_main_text
from footfall.llm.licenses import common_licenses, scan_licenses
from footfall.llm.packing import tokenize_and_chunk, pack_chunks
from footfall.llm.quality import QualityRules, with_quality
from footfall.llm.secret_examples import generate_synthetic_findings
from footfall.llm.secret_scan import SecretModel, find_secrets
from footfall.llm.simhash import near_duplicate_groups
from footfall.llm.substrings import remove_repeats
from footfall.sources.inputs import has_input, input_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(codes, codes.filter("id % 100 = 0"), k=10)


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    vocabulary = unigram.Vocabulary.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = unigram.encode_and_verify(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document and hash the rest."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept", words("text")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret in the documents with its position and predicted label."""
    model = SecretModel.fit(generate_synthetic_findings(spark))
    return find_secrets(read_table(spark, data_dir, "documents"), model, path="source")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), common_licenses(spark)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    lang_rules = fit_bands_from_labels(spark, docs, data_dir)
    return with_quality(docs.select("doc_id", "text", "lang"), by_lang=lang_rules).drop(
        "text", "lang"
    )


def fit_bands_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> dict[str | None, QualityRules]:
    """Fit per-language rules to the `docs` labelled good, or return {} if `labels` is missing."""
    if not has_input(spark, data_dir, "labels"):
        return {}
    return fit_bands(docs, read_table(spark, data_dir, "labels").filter("quality = 1"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = chunks_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"))


def chunks_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk `docs` with the byte-level tokenizer and add the CRC-32 of each chunk's token ids."""
    chunks = tokenize_and_chunk(docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
