"""Document quality filtering based on word counts and compression ratios.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive
text such as templates, tables or keyword stuffing; a much higher one indicates noise or encoded
data. Each document is checked against the band (lower and upper bounds) for its length. Fixed-size
chunks are also checked, to detect mixed content whose overall ratio looks normal.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from zstandard import ZstdCompressor

from dockcast.llm.arrays import hash_windows
from dockcast.llm.frames import (
    exact_quantiles,
    stored,
    to_utf8_bytes,
    with_struct_fields,
)

# (length in bytes, min ratio, max ratio). Wide enough for prose in any common script.
PROSE_BANDS = (
    (64, 0.55, 1.30),
    (128, 0.50, 1.12),
    (256, 0.44, 0.92),
    (512, 0.38, 0.83),
    (1024, 0.33, 0.78),
    (2048, 0.29, 0.72),
    (4096, 0.26, 0.67),
    (8192, 0.24, 0.63),
    (16384, 0.22, 0.60),
    (32768, 0.20, 0.57),
    (65536, 0.18, 0.55),
    (1048576, 0.12, 0.52),
)

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_EXAMPLES_PER_BAND = 30
_BAND_QUANTILES = (0.005, 0.995)
_TREND_OCTAVES = 2
# Approximate fixed overhead of the zstd frame and entropy coding tables.
_HEADER_BYTES = 64

_VERDICT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "compression_ratio": pa.float64(),
        "odd_chunk_share": pa.float64(),
        "reason": pa.string(),
    }
)
_EXAMPLE_TYPE = pa.struct(
    {"length": pa.int64(), "ratio": pa.float64(), "chunks": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``max_repeat_percent`` caps the percentage of words that belong to a repeated trigram.
    ``bands`` are interpolated over log length and clamped outside their range.
    ``max_odd_chunks`` is the maximum fraction of chunks allowed outside ``chunk_band``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    chunk_band: tuple[float, float] = (0.33, 0.78)
    max_odd_chunks: float = 0.3


@dataclass(frozen=True)
class _CompressionBand:
    """Ratio bounds and median at a given length. Nearby ratios scale as ``length ** trend``."""

    length: int
    low: float
    high: float
    middle: float
    trend: float


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) < 3:
        return 0
    trigram_hashes = hash_windows(
        np.fromiter(map(hash, words), np.int64, len(words)), 3
    )
    _, inverse, counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = counts[inverse] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool)))


def _compression_ratio(compressor: ZstdCompressor, text: bytes) -> float:
    return len(compressor.compress(text)) / len(text) if text else 1.0


def _chunk_compression_ratios(
    compressor: ZstdCompressor, text: bytes, chunk_size: int
) -> list[float]:
    """Return the compression ratio of each chunk.

    The last chunk is aligned to the end of the text, so every chunk has the size the band assumes.
    """
    if len(text) < chunk_size:
        return []
    starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
    return [
        _compression_ratio(compressor, text[start : start + chunk_size])
        for start in starts
    ]


def _outlier_chunk_fraction(
    compressor: ZstdCompressor, text: bytes, rules: QualityRules
) -> float:
    ratios, (low, high) = (
        _chunk_compression_ratios(compressor, text, rules.chunk_bytes),
        rules.chunk_band,
    )
    return sum(not low <= ratio <= high for ratio in ratios) / max(len(ratios), 1)


def _evaluate_text(
    compressor: ZstdCompressor,
    text: bytes,
    low: float,
    high: float,
    rules: QualityRules,
) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeated = _count_repeated_words(words)
    ratio = _compression_ratio(compressor, text)
    outlier_fraction = _outlier_chunk_fraction(compressor, text, rules)
    failures = {
        "few_words": len(words) < rules.min_words,
        "repeated_words": bool(
            100 * n_repeated > rules.max_repeat_percent * len(words)
        ),
        "repetitive": ratio < low,
        "incompressible": ratio > high,
        "odd_chunks": outlier_fraction > rules.max_odd_chunks,
    }
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": failures["few_words"] or failures["repeated_words"],
        "kept": not any(failures.values()),
        "compression_ratio": ratio,
        "odd_chunk_share": outlier_fraction,
        "reason": next((reason for reason, failed in failures.items() if failed), None),
    }


def _make_quality_udf(rules: QualityRules):
    @F.arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def evaluate_quality_batch(batch: pa.Array) -> pa.Array:
        compressor = ZstdCompressor(level=rules.level)
        texts = batch.to_pylist()
        band_lengths, *limits = np.array(rules.bands).T
        log_lengths = np.log2([max(len(text), 1) for text in texts])
        lows, highs = (
            np.interp(log_lengths, np.log2(band_lengths), limit) for limit in limits
        )
        inputs = zip(texts, lows, highs, strict=True)
        return pa.array(
            [_evaluate_text(compressor, *args, rules) for args in inputs], _VERDICT_TYPE
        )

    return evaluate_quality_batch


def evaluate_quality(
    docs: DataFrame, rules: QualityRules | None = None, text_column: str = "text"
) -> DataFrame:
    """Add counts, compression metrics and a pass/fail result to each row, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags texts with too few words or too many repeated words.
    ``kept`` also requires ``compression_ratio`` and ``odd_chunk_share`` to be within their limits,
    and ``reason`` names the first rule that failed.

    Null text is treated as empty and fails the minimum word count. Long texts are not truncated.
    Rows are evaluated independently, so duplicates get identical results and empty input yields
    empty output. Input columns with the names above are overwritten; all others pass through,
    including nulls.
    """
    return with_struct_fields(
        docs, _make_quality_udf(rules or QualityRules())(to_utf8_bytes(text_column))
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules | None = None, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    return docs.filter(
        _make_quality_udf(rules or QualityRules())(to_utf8_bytes(text_column))["kept"]
    )


def _measure_compression(
    compressor: ZstdCompressor, text: bytes, chunk_size: int
) -> dict:
    chunk_ratios = _chunk_compression_ratios(compressor, text, chunk_size)
    return {
        "length": len(text),
        "ratio": _compression_ratio(compressor, text),
        "chunks": chunk_ratios,
    }


def _measure_trusted_texts(
    texts: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute ``length``, ``ratio`` and chunk ratios (``chunks``) per distinct trusted text."""

    @F.arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def measure_compression_batch(batch: pa.Array) -> pa.Array:
        compressor = ZstdCompressor(level=rules.level)
        chunk_size = rules.chunk_bytes
        return pa.array(
            [
                _measure_compression(compressor, text.as_py(), chunk_size)
                for text in batch
            ],
            _EXAMPLE_TYPE,
        )

    metrics = texts.select(
        "id",
        F.xxhash64("text").alias("text_hash"),
        measure_compression_batch("text").alias("example"),
    )
    # Shuffle only the metrics. Spark would push a semi join below the UDF and shuffle the texts.
    trusted_metrics = metrics.join(trusted_ids.distinct().hint("merge"), "id")
    return stored(
        trusted_metrics.select("text_hash", "example.*").distinct().drop("text_hash"),
        "examples",
    )


def _sample_trusted_ids(
    texts: DataFrame, trusted_ids: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` trusted ids, stratified by log2 length.

    Each bucket contributes about the same number of ids, or all of its ids if it has fewer.
    """
    buckets = texts.select("id", F.floor(F.log2(F.length("text"))).alias("octave"))
    buckets = buckets.join(trusted_ids, "id", "semi").distinct()
    with_counts = buckets.join(F.broadcast(buckets.groupBy("octave").count()), "octave")
    # A hash scaled by bucket size approximates the rank without sorting each bucket in one task.
    approx_rank = F.abs(F.xxhash64("id").cast("double")) * F.col("count")
    return with_counts.orderBy(approx_rank, "id").limit(sample_size).select("id")


def _compute_band_limits(
    quantiles: Sequence[float], stddev: float, margins: tuple[float, float]
) -> tuple[float, float]:
    return float(quantiles[0] - margins[0] * stddev), float(
        quantiles[1] + margins[1] * stddev
    )


def _fit_bands_by_length(
    examples: DataFrame,
    lengths: list[int],
    margins: tuple[float, float],
    radius: float = 1,
) -> list[_CompressionBand]:
    """Fit a band at each length with enough examples within ``radius`` octaves (log2 units)."""
    band, length, log_offset, ratio = map(F.col, ("band", "length", "octaves", "ratio"))
    neighbours = (
        examples.select("length", "ratio", F.explode(F.lit(lengths)).alias("band"))
        .withColumn("octaves", F.log2(length / band))
        .filter(F.abs(log_offset) <= max(radius, _TREND_OCTAVES))
    )
    in_radius = F.abs(log_offset) <= radius
    fits = neighbours.groupBy("band").agg(
        F.count_distinct(F.when(in_radius, length)).alias("lengths"),
        (
            F.bool_or(in_radius & (length < band))
            & F.bool_or(in_radius & (length > band))
        ).alias("enclosed"),
        F.regr_slope(ratio, F.when(in_radius, log_offset)).alias("slope"),
        F.regr_slope(F.log2(ratio), log_offset).alias("trend"),
    )
    fits = fits.filter(
        F.col("enclosed") & (F.col("lengths") >= _EXAMPLES_PER_BAND)
    ).collect()
    if not fits:
        return []
    slope = F.coalesce(*(F.when(band == fit.band, fit.slope) for fit in fits))
    detrended = neighbours.filter(in_radius & slope.isNotNull()).withColumn(
        "ratio", ratio - slope * log_offset
    )
    stddevs = dict(detrended.groupBy("band").agg(F.stddev_pop(ratio)).collect())
    quantiles = exact_quantiles(detrended, "band", "ratio", [0.5, *_BAND_QUANTILES])
    trends = {fit.band: min(fit.trend, 0.0) for fit in fits}
    return [
        _CompressionBand(
            band_length,
            *_compute_band_limits(bounds, stddevs[band_length], margins),
            median,
            trends[band_length]
        )
        for band_length, (median, *bounds) in sorted(quantiles.collect())
    ]


def _interpolate_band(
    length: int, fitted_bands: list[_CompressionBand]
) -> tuple[int, float, float]:
    """Interpolate limits between fitted bands, or extrapolate along the nearest band's trend."""
    first, last = fitted_bands[0], fitted_bands[-1]
    if length > last.length:
        # Ratios decline more slowly as length grows, so they lie between the trend and a constant.
        return length, last.low * (length / last.length) ** last.trend, last.high
    if length < first.length:
        # As length shrinks, ratios vary more and rise faster. The trend is the lower bound. The
        # upper bound is an inverse square root with the same initial slope, plus header overhead.
        spread_factor = (first.length / length) ** 0.5
        min_median = first.middle * (length / first.length) ** first.trend
        max_median = first.middle * (1 - 2 * first.trend * (spread_factor - 1))
        max_median += _HEADER_BYTES * (1 / length - 1 / first.length)
        lower_width = first.middle - first.low
        upper_width = first.high - first.middle
        return (
            length,
            min_median - lower_width * spread_factor,
            max_median + upper_width * spread_factor,
        )
    lengths, *limits = zip(
        *((band.length, band.low, band.high) for band in fitted_bands), strict=True
    )
    low, high = (
        float(np.interp(np.log2(length), np.log2(lengths), limit)) for limit in limits
    )
    return length, low, high


def _fit_text_bands(
    examples: DataFrame, rules: QualityRules, margins: tuple[float, float]
) -> tuple[tuple[int, float, float], ...]:
    lengths = [band[0] for band in rules.bands]
    fitted_bands = _fit_bands_by_length(examples, lengths, margins)
    if not fitted_bands:
        distinct_lengths = examples.select(
            F.lit(0).alias("corpus"), "length"
        ).distinct()
        if distinct_lengths.count() >= _EXAMPLES_PER_BAND:
            (median,) = (
                exact_quantiles(distinct_lengths, "corpus", "length", [0.5])
                .first()
                .quantiles
            )
            fitted_bands = _fit_bands_by_length(
                examples, [int(median)], margins, np.inf
            )
    if not fitted_bands:
        logging.getLogger(__name__).warning(
            "too few good examples to fit the whole-text bands"
        )
        return rules.bands
    return tuple(_interpolate_band(length, fitted_bands) for length in lengths)


def _fit_chunk_band(
    examples: DataFrame, rules: QualityRules, margins: tuple[float, float]
) -> tuple[float, float]:
    """Fit the chunk band. Each text's chunk weights sum to one, so long texts do not dominate.

    Compressed sizes are integers, so the collected histogram has at most about ``chunk_bytes`` rows.
    """
    # Use decimal weights so the sum does not depend on aggregation order.
    weight = (1 / F.size("chunks")).cast("decimal(16, 15)")
    weighted = examples.filter(F.size("chunks") > 0).withColumn("weight", weight)
    chunks = weighted.select(F.explode("chunks").alias("ratio"), "weight")
    histogram = sorted(chunks.groupBy("ratio").agg(F.sum("weight")).collect())
    ratios, weights = np.array(histogram, float).reshape(-1, 2).T
    if round(weights.sum()) < _EXAMPLES_PER_BAND:
        logging.getLogger(__name__).warning(
            "too few good examples to fit the chunk band"
        )
        return rules.chunk_band
    quantiles = np.quantile(
        ratios, _BAND_QUANTILES, weights=weights, method="inverted_cdf"
    )
    return _compute_band_limits(
        quantiles, np.sqrt(np.cov(ratios, aweights=weights, ddof=0)), margins
    )


def fit_bands(
    docs: DataFrame,
    trusted_ids: DataFrame,
    rules: QualityRules | None = None,
    max_examples: int | None = None,
    margins: tuple[float, float] = (0.75, 4.0),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityRules:
    """Fit the whole-text bands and the chunk band of ``rules`` to known high-quality documents.

    Uses every document in ``trusted_ids`` and all its chunks, deduplicated by text. Each band covers
    the central 99% of examples near its length, using exact quantiles, and is widened by ``margins``
    standard deviations below and above. Set ``max_examples`` to evaluate the fit with fewer labels:
    that many documents are sampled by hash, about evenly across log2 length buckets.

    Lengths with too few examples are extrapolated from the nearest fitted band along its trend.
    Falls back to the existing limits, with a warning, only if there are too few examples overall.
    """
    rules = rules or QualityRules()
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    texts = texts.filter(F.length("text") > 0)
    example_ids = trusted_ids.select(F.col(id_column).alias("id"))
    if max_examples is not None:
        example_ids = _sample_trusted_ids(texts, example_ids, max_examples)
    examples = _measure_trusted_texts(texts, example_ids, rules)
    bands = _fit_text_bands(examples, rules, margins)
    chunk_band = _fit_chunk_band(examples, rules, margins)
    return replace(rules, bands=bands, chunk_band=chunk_band)
