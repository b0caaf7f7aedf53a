"""Fit compression ratio bands to known-good documents.

Generic bands are too wide to detect tables, menus and padded words, which compress only slightly
better than prose. Within a bucket (one language and one octave, i.e. doubling of length), the ratio
of good text is linear in log length, and the residual variance determines the bounds. Sparse
buckets are smoothed with examples from neighbouring octaves and other languages.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace
from math import log2, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import apply_arrow_udf, utf8
from footfall.llm.quality import Band, QualityRules, compression_ratio
from footfall.operators.skew import fits_broadcast
from footfall.scratch import materialize, temporary_scratch

# Buckets with fewer distinct lengths are smoothed with pooled data, in proportion to the shortfall.
_MIN_DISTINCT_LENGTHS = 20
# Octaves included in pooling. Under 16 bytes, the ratio only measures the frame header.
_POOLED_OCTAVES = range(5, 32)
# Weight of an example one octave away. Increased if the effective sample size is too small.
_NEIGHBOUR_WEIGHT = 1 / 16


class _LinearFit(NamedTuple):
    """A least-squares fit of compression ratio (y) against log2 of the length (x)."""

    n_lengths: float
    mean_x: float
    mean_y: float
    slope: float
    squares_x: float
    variance: float

    def prediction_interval(
        self, n_bytes: int, deviations: float
    ) -> tuple[float, float]:
        """Return the ratio bounds for a new text. They widen where examples are sparse."""
        offset = log2(n_bytes) - self.mean_x
        expected = self.mean_y + self.slope * offset
        variance = self.variance * (1 + 1 / self.n_lengths + offset**2 / self.squares_x)
        # First-order approximation of the Student's t quantile from the normal quantile.
        quantile = deviations * (1 + (deviations**2 + 1) / (4 * (self.n_lengths - 2)))
        margin = quantile * sqrt(variance)
        return round(expected - margin, 4), round(expected + margin, 4)


class _BucketStats(NamedTuple):
    """Regression statistics for one language and octave (the bit length of the byte count)."""

    lang: str | None
    octave: int
    n_lengths: int
    mean_x: float
    mean_y: float
    squares_x: float
    products: float
    squares_y: float
    within: float


def fit_bands(
    docs: DataFrame,
    good_ids: DataFrame,
    rules: QualityRules = QualityRules(),
    deviations: float = 3.5,
    max_examples: int | None = None,
) -> dict[str | None, QualityRules]:
    """Return `rules` with bands fitted per `lang`. Languages without examples get pooled bands.

    The examples are all `docs` whose `doc_id` is in `good_ids`. Spark aggregates them to one row
    per language and octave, and only those rows are collected. Null ids and null or empty texts are
    ignored, and a null language forms its own group. Each distinct length counts once, so a large
    cluster of duplicates cannot narrow a band.

    The lower bound is `deviations` standard deviations below the expected ratio. The upper bound is
    only ever raised, because names, numbers or a quotation in another language make good text
    harder to compress. For lengths far from any example, the bands widen to those of `rules`.

    For a trial fit, `max_examples` caps the number of ids. They are sampled by hash, round-robin
    across languages and octaves, so small buckets keep all their ids.
    """
    with temporary_scratch(docs.sparkSession):
        if max_examples is not None:
            good_ids = _sample_ids_stratified(docs, good_ids, max_examples)
        examples = _measure_examples(docs, good_ids.select("doc_id"))
        buckets = [
            _BucketStats(*row) for row in _aggregate_bucket_stats(examples).collect()
        ]
    buckets.sort(key=lambda bucket: (repr(bucket.lang), bucket.octave))
    poolable = [bucket for bucket in buckets if bucket.octave in _POOLED_OCTAVES]
    offsets = _language_offsets(poolable)
    centred = _merge_by_octave(
        b._replace(mean_y=b.mean_y - offsets[b.lang]) for b in poolable
    )

    pooled = replace(
        rules, bands=_build_bands([], _merge_by_octave(poolable), rules, deviations)
    )
    rules_by_lang = defaultdict(lambda: pooled)
    buckets_by_lang = defaultdict(list)
    for bucket in buckets:
        buckets_by_lang[bucket.lang].append(bucket)
    for lang, lang_buckets in buckets_by_lang.items():
        shifted = [
            bucket._replace(mean_y=bucket.mean_y + offsets[lang]) for bucket in centred
        ]
        rules_by_lang[lang] = replace(
            rules, bands=_build_bands(lang_buckets, shifted, rules, deviations)
        )
    return rules_by_lang


def _sample_ids_stratified(
    docs: DataFrame, good_ids: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` ids evenly across buckets. Small buckets keep all their ids."""
    bucket = F.struct(
        "lang", F.length(F.bin(F.octet_length("text"))).alias("octave")
    ).alias("cell")
    bucketed = docs.filter("text <> ''").select("doc_id", bucket)
    eligible = materialize(
        bucketed.join(good_ids.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    if eligible.count() <= max_examples:
        return eligible.select("doc_id")
    sizes = materialize(eligible.groupBy("cell").count())
    counts = sorted(count for (count,) in sizes.select("count").collect())
    remaining = max_examples
    for i, count in enumerate(counts):
        quota = remaining / (len(counts) - i)
        remaining -= min(count, quota)
    # Downsample large buckets to a safe margin above the quota, so no task ranks one in full.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = eligible.join(sizes, "cell").filter(
        sample_key * F.col("count") <= 2 * quota + 100
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(sample_key, "doc_id"))
    ranked = candidates.withColumn("turn", rank).orderBy("turn", sample_key, "doc_id")
    return ranked.limit(max_examples).select("doc_id")


def _measure_examples(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Compute length and compression ratio for the `docs` in `ids`, without shuffling text."""
    if fits_broadcast(ids):
        return _measure_compression(docs.join(F.broadcast(ids), "doc_id", "left_semi"))
    # Use an inner join: Spark would push a semi join below the projection and shuffle the text.
    return _measure_compression(docs).join(ids.distinct(), "doc_id")


def _measure_compression(docs: DataFrame) -> DataFrame:
    return docs.filter("text <> ''").select(
        "doc_id",
        "lang",
        F.octet_length("text").alias("n_bytes"),
        apply_arrow_udf(compression_ratio, utf8("text"), "double").alias("ratio"),
    )


def _aggregate_bucket_stats(measurements: DataFrame) -> DataFrame:
    """Aggregate to one row per bucket, with columns in `_BucketStats` field order."""
    by_length = measurements.groupBy("lang", "n_bytes").agg(
        F.log2("n_bytes").alias("x"),
        F.avg("ratio").alias("y"),
        F.var_pop("ratio").alias("within"),
    )
    return by_length.groupBy("lang", F.length(F.bin("n_bytes"))).agg(
        F.count("*"),
        F.avg("x"),
        F.avg("y"),
        F.regr_sxx("y", "x"),
        F.regr_sxy("y", "x"),
        F.regr_syy("y", "x"),
        F.avg("within"),
    )


def _merge_weighted_buckets(weighted: list[tuple[float, _BucketStats]]) -> _BucketStats:
    """Merge (weight, bucket) pairs into one set of weighted statistics."""
    n = sum(w * b.n_lengths for w, b in weighted)
    x = sum(w * b.n_lengths * b.mean_x for w, b in weighted) / n
    y = sum(w * b.n_lengths * b.mean_y for w, b in weighted) / n
    centred = [(w, b, b.mean_x - x, b.mean_y - y) for w, b in weighted]
    return weighted[0][1]._replace(
        n_lengths=n,
        mean_x=x,
        mean_y=y,
        squares_x=sum(
            w * (b.squares_x + b.n_lengths * dx * dx) for w, b, dx, _ in centred
        ),
        products=sum(
            w * (b.products + b.n_lengths * dx * dy) for w, b, dx, dy in centred
        ),
        squares_y=sum(
            w * (b.squares_y + b.n_lengths * dy * dy) for w, b, _, dy in centred
        ),
        within=sum(w * b.n_lengths * b.within for w, b in weighted) / n,
    )


def _merge_by_octave(buckets: Iterable[_BucketStats]) -> list[_BucketStats]:
    by_octave = defaultdict(list)
    for bucket in buckets:
        by_octave[bucket.octave].append((1, bucket))
    return list(map(_merge_weighted_buckets, by_octave.values()))


def _fit_line(
    octave: int, bucket: _BucketStats | None, pooled: list[_BucketStats]
) -> _LinearFit | None:
    """Fit a line to `bucket`, smoothed with `pooled`. Return None with fewer than three lengths."""
    weighted = [(1, bucket)] if bucket else []
    if octave in _POOLED_OCTAVES and (shrinkage := 1 - _sample_size_weight(bucket)):
        decay, distances = _NEIGHBOUR_WEIGHT, [
            (abs(b.octave - octave), b) for b in pooled
        ]
        while (
            decay < 0.5
            and sum(decay**d * b.n_lengths for d, b in distances)
            < _MIN_DISTINCT_LENGTHS
        ):
            decay *= 1.1
        weighted += [(shrinkage * decay**d, b) for d, b in distances]
    stats = _merge_weighted_buckets(weighted) if weighted else None
    if stats is None or stats.n_lengths <= 2 or stats.squares_x <= 0:
        return None
    slope = stats.products / stats.squares_x
    variance = (
        max(0, stats.squares_y - slope * stats.products) / (stats.n_lengths - 2)
        + stats.within
    )
    return _LinearFit(
        stats.n_lengths, stats.mean_x, stats.mean_y, slope, stats.squares_x, variance
    )


def _sample_size_weight(bucket: _BucketStats | None) -> float:
    return min(1, bucket.n_lengths / _MIN_DISTINCT_LENGTHS) if bucket else 0


def _language_offsets(buckets: list[_BucketStats]) -> dict[str | None, float]:
    """Return each language's mean residual from the fit pooled over all languages."""
    pooled = _merge_by_octave(buckets)
    fits = {
        bucket.octave: _fit_line(bucket.octave, bucket, pooled) for bucket in pooled
    }
    totals = defaultdict(float)
    counts = defaultdict(int)
    for bucket in buckets:
        if fit := fits[bucket.octave]:
            expected = fit.mean_y + fit.slope * (bucket.mean_x - fit.mean_x)
            totals[bucket.lang] += bucket.n_lengths * (bucket.mean_y - expected)
            counts[bucket.lang] += bucket.n_lengths
    return defaultdict(
        float, {lang: totals[lang] / count for lang, count in counts.items()}
    )


def _build_bands(
    buckets: list[_BucketStats],
    pooled: list[_BucketStats],
    rules: QualityRules,
    deviations: float,
) -> tuple[Band, ...]:
    """Build bands at the breakpoints of `rules` and at both ends of each fitted octave."""
    by_octave = {bucket.octave: bucket for bucket in buckets}
    fits = {
        n: _fit_line(n, by_octave.get(n), pooled)
        for n in {*by_octave, *_POOLED_OCTAVES}
    }
    valid_fits = {octave: fit for octave, fit in fits.items() if fit}

    def band_at(n_bytes: int) -> Band:
        baseline = rules.band_at(n_bytes)
        if fit := valid_fits.get(n_bytes.bit_length()):
            low, high = fit.prediction_interval(n_bytes, deviations)
            # Sparse data widens the interval, but is no reason to be more permissive than `rules`.
            shrinkage = 1 - _sample_size_weight(by_octave.get(n_bytes.bit_length()))
            low = low + shrinkage * max(0, baseline.low - low)
            high = max(high, baseline.high)
            return Band(n_bytes, low, high - shrinkage * (high - baseline.high))
        return baseline

    edges = {1 << power for octave in valid_fits for power in (octave - 1, octave)}
    lengths = (
        edges | {edge - 1 for edge in edges} | {band.n_bytes for band in rules.bands}
    )
    return tuple(map(band_at, sorted(lengths)))
