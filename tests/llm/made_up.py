"""Builders for test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import create_literal_df

_SYLLABLES = (
    "an be ci do er fu ga he in jo ka le mi no or pu qua re st th un ve wo xi yo ze"
)
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *"anchor code context count host ids kept length node offset original path".split(),
    *"place pos prefix row salt score start version words wrapper _salt".split(),
    "odd.`name",
)


def words(rng: random.Random, n_words: int) -> list[str]:
    syllables = _SYLLABLES.split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(random.Random(str(seed)), n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("mine")))
