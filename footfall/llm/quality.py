"""Document quality rules based on word counts, repetition and compression ratio bands.

The compression ratio of prose depends mostly on its length. Text that compresses much better is
repetitive, and text that barely compresses is noise or encoded data. The default bands suit any
prose; `band_fitting` narrows them to a specific corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import apply_arrow_udf, utf8, with_struct_fields

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_ZSTD_LEVEL = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string,
    compression_ratio double, n_chunks long, n_odd_chunks long
"""


class Band(NamedTuple):
    """Accepted range of compression ratios (compressed size / UTF-8 size) for a text length."""

    n_bytes: int
    low: float
    high: float


# Wide enough for prose in any script. The zstd frame header alone pushes short texts above 1.
PROSE_BANDS = (
    Band(16, 0.60, 1.60),
    Band(64, 0.50, 1.25),
    Band(256, 0.40, 1.05),
    Band(1024, 0.28, 0.79),
    Band(2048, 0.24, 0.74),
    Band(8192, 0.18, 0.68),
    Band(131072, 0.12, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. `bands` must be sorted by ascending length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[Band, ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3

    def band_at(self, n_bytes: int) -> Band:
        """Interpolate the band for a length on a log scale, clamping to the first and last bands."""
        lengths, lows, highs = zip(*self.bands)
        log_size = log(max(n_bytes, 1))
        log_lengths = np.log(lengths)
        return Band(
            n_bytes,
            np.interp(log_size, log_lengths, lows),
            np.interp(log_size, log_lengths, highs),
        )


def with_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    by_lang: Mapping[str | None, QualityRules] | None = None,
    lang: str = "lang",
) -> DataFrame:
    """Evaluate quality rules on the full `text` of each row independently, without a shuffle.

    Adds the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur more than once).
    `base_failed` is true if there are too few words or too many repeated ones. To pass, the text's
    `compression_ratio` must also be within its band, and at most a configured fraction of its
    `n_chunks` may be outliers (`n_odd_chunks`). `kept` is true if all rules pass, and `reason`
    names the first failed rule. Null text is treated as empty: it has no ratio and too few words.

    `by_lang` overrides the rules for specific values of the `lang` column. Without it, that column
    is not read. If it is a `defaultdict`, its default replaces `rules`.
    """
    lang_rules = dict(by_lang or {})
    if isinstance(by_lang, defaultdict):
        rules = by_lang.default_factory()

    def evaluate_doc(doc: dict) -> dict:
        return _evaluate_quality(doc["text"], lang_rules.get(doc["lang"], rules))

    language = F.col(lang) if lang_rules else F.lit("")
    doc = F.struct(utf8("text").alias("text"), language.alias("lang"))
    return with_struct_fields(docs, apply_arrow_udf(evaluate_doc, doc, _METRICS_SCHEMA))


def _evaluate_quality(text: bytes, rules: QualityRules) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words)
    ratio = compression_ratio(text)
    band = rules.band_at(len(text))
    chunk_ratios = _chunk_ratios(text, rules.chunk_bytes)
    chunk_band = rules.band_at(rules.chunk_bytes)
    n_outlier_chunks = sum(
        not chunk_band.low <= r <= chunk_band.high for r in chunk_ratios
    )
    failed = {
        "too_few_words": len(words) < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * len(words),
        "repetitive": ratio is not None and ratio < band.low,
        "incompressible": ratio is not None and ratio > band.high,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunk_share * len(chunk_ratios),
    }
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": failed["too_few_words"] or failed["repeated_words"],
        "kept": not any(failed.values()),
        "reason": next(filter(failed.get, failed), None),
        "compression_ratio": ratio,
        "n_chunks": len(chunk_ratios),
        "n_odd_chunks": n_outlier_chunks,
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = np.flatnonzero([counts[ngram] > 1 for ngram in ngrams])
    return _REPEAT_WINDOW + int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())


def compression_ratio(text: bytes) -> float | None:
    """Return the Zstandard-compressed size divided by the original size, or None for empty text."""
    return len(zstandard.compress(text, _ZSTD_LEVEL)) / len(text) if text else None


def _chunk_ratios(text: bytes, size: int) -> list[float]:
    """Return each chunk's compression ratio, or an empty list if the text fits in one chunk.

    The last chunk may overlap the previous one so that every chunk is full size.
    """
    if len(text) <= size:
        return []
    starts = [*range(0, len(text) - size, size), len(text) - size]
    return [compression_ratio(text[start : start + size]) for start in starts]
