"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile ranks the most frequent character n-grams of a text or language. Each document is
assigned the language whose profile has the smallest out-of-place distance: the sum of the rank
differences of the document's n-grams, with a fixed penalty for missing n-grams.

N-grams are one to three characters of a lowercased word padded with a space on each side.
Frequency ties are broken by code point order.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.arrays import expand_ranges, slice_by_size, run_lengths, run_starts
from dockcast.llm.frames import to_utf8_bytes, with_struct_fields

UNDETERMINED = "und"

# An n-gram code packs three code points, most significant first, padded with zeros.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARS_PER_BATCH = 1 << 16
# Added to each text's length when batching, so that a text index and an n-gram fit in 63 bits.
_TEXT_OVERHEAD = 64
_MAX_BUFFERED_COUNTS = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    ngrams: dict[str, list[str]]
    size: int


def _encode_ngram(ngram: str) -> int:
    return sum(ord(char) << _CODE_POINT_BITS * (2 - i) for i, char in enumerate(ngram))


def _decode_ngram(code: int) -> str:
    code_points = (
        code >> _CODE_POINT_BITS * i & (1 << _CODE_POINT_BITS) - 1 for i in (2, 1, 0)
    )
    return "".join(chr(point) for point in code_points if point)


def _normalize_code_point(point: int) -> int:
    is_word_char = unicodedata.category(chr(point))[0] in "LM"
    return ord(chr(point).lower()[0]) if is_word_char else _SPACE


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per text. Return text indices, codes and counts, sorted by index and code."""
    padded = [f" {text} " for text in texts]
    code_points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), "<u4")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = np.array([0, *map(_normalize_code_point, distinct_points.tolist())])
    alphabet, inverse = np.unique(normalized, return_inverse=True)
    bits = (len(alphabet) - 1).bit_length()
    key_type = np.int32 if len(texts) << 3 * bits < 1 << 31 else np.int64
    symbol_lookup = np.zeros(distinct_points[-1] + 1, key_type)
    symbol_lookup[distinct_points] = inverse[1:]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int16), list(map(len, padded)))

    partial_counts = []
    for start in range(0, len(text_ids), _CHARS_PER_BATCH):
        symbols = symbol_lookup.take(code_points[start : start + _CHARS_PER_BATCH + 2])
        is_word_char = symbols != symbol_lookup[_SPACE]
        batch_text_ids = text_ids[start : start + _CHARS_PER_BATCH].astype(key_type)
        unigrams = (batch_text_ids << bits | symbols[:-2]) << 2 * bits
        bigrams = unigrams | symbols[1:-1] << bits
        keys = (
            unigrams * is_word_char[:-2],
            bigrams * (is_word_char[:-2] | is_word_char[1:-1]),
            (bigrams | symbols[2:]) * is_word_char[1:-1],
        )
        partial_counts = [
            _merge_counts(
                [*partial_counts, np.unique(np.concatenate(keys), return_counts=True)]
            )
        ]
    keys, counts = partial_counts[0]
    keys, counts = keys[keys != 0].astype(np.int64), counts[keys != 0]
    mask = (1 << bits) - 1
    codes = sum(
        alphabet[keys >> bits * i & mask] << _CODE_POINT_BITS * i for i in range(3)
    )
    return keys >> 3 * bits, codes, counts


def _decode_in_batches(texts: pa.Array) -> Iterator[list[str]]:
    sizes = pc.binary_length(texts).to_numpy() + _TEXT_OVERHEAD
    for batch in slice_by_size(sizes, _CHARS_PER_BATCH):
        yield [text.decode(errors="replace") for text in texts[batch].to_pylist()]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per language within a task, flushing when the buffer is full."""

    def flush() -> Iterator[pa.RecordBatch]:
        for language in list(buffer):
            codes, counts = _merge_counts(buffer.pop(language))
            labels = pa.repeat(language, len(codes))
            yield pa.record_batch({"language": labels, "code": codes, "count": counts})

    buffer, buffer_size = {}, 0
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in _decode_in_batches(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                _, codes, counts = _count_ngrams([" ".join(texts)])
                buffer.setdefault(language, []).append((codes, counts))
                if (buffer_size := buffer_size + len(codes)) > _MAX_BUFFERED_COUNTS:
                    yield from flush()
                    buffer_size = 0
    yield from flush()


def fit_language_profiles(
    docs: DataFrame,
    profile_size: int = 400,
    max_languages: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Count the n-grams of all labelled texts and keep the top ``profile_size`` per language.

    Texts are not truncated or deduplicated. Rows with a null language or no letters are ignored,
    and empty input yields no profiles. Raises ``ValueError`` if there are more than
    ``max_languages`` labels.
    """
    labelled_df = docs.select(
        F.col(language_column).cast("string"), to_utf8_bytes(text_column)
    )
    counts_df = (
        labelled_df.toDF("language", "text")
        .dropna(subset="language")
        .mapInArrow(_count_ngrams_by_language, "language string, code long, count long")
        .groupBy("language", "code")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "code")
    )
    top_ngrams_df = counts_df.withColumn("rank", rank).filter(
        F.col("rank") <= profile_size
    )
    ranked_codes = F.sort_array(F.collect_list(F.struct("rank", "code")))["code"]
    rows = (
        top_ngrams_df.groupBy("language")
        .agg(ranked_codes)
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    return LanguageProfiles(
        {language: list(map(_decode_ngram, codes)) for language, codes in rows},
        profile_size,
    )


class _ProfileMatcher:
    """Nearest-profile classifier backed by a lookup table of ranks by language and n-gram."""

    def __init__(self, profiles: LanguageProfiles):
        self._languages = sorted(profiles.ngrams)
        self._size = profiles.size
        codes = [
            list(map(_encode_ngram, profiles.ngrams[language]))
            for language in self._languages
        ]
        self._codes = np.array(sorted({0}.union(*codes)))
        self._ranks = np.full((len(codes), len(self._codes)), -self._size, np.int32)
        for ranks, profile_codes in zip(self._ranks, codes, strict=True):
            ranks[self._codes.searchsorted(profile_codes)] = np.arange(
                len(profile_codes)
            )

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self._languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        text_ids, codes, counts = _count_ngrams(texts)
        order = np.argsort((text_ids << 40) - counts, kind="stable")
        text_ranks = expand_ranges(0, run_lengths(run_starts(text_ids), len(text_ids)))
        in_profile = text_ranks < self._size
        text_ids, codes, text_ranks = (
            text_ids[in_profile],
            codes[order[in_profile]],
            text_ranks[in_profile],
        )
        code_idx = self._codes.searchsorted(codes, "right") - 1
        code_idx[self._codes[code_idx] != codes] = 0
        distances = np.array(
            [
                np.bincount(
                    text_ids,
                    np.minimum(np.abs(ranks[code_idx] - text_ranks), self._size),
                    len(texts),
                )
                for ranks in self._ranks
            ]
        )
        max_distances = self._size * np.bincount(text_ids, minlength=len(texts))
        return [
            (
                (self._languages[nearest], 1 - distances[nearest, i] / max_distances[i])
                if any(map(str.isalpha, texts[i]))
                else (UNDETERMINED, 0.0)
            )
            for i, nearest in enumerate(distances.argmin(axis=0))
        ]


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on the text, without a shuffle.

    The score is 1 for identical profiles and 0 if no n-gram is shared. Ties are broken by language
    name. Texts that are null or have no letters get ``und`` and 0, as do all texts if there are no
    profiles. Long texts are not truncated. Duplicate rows get identical results, and empty input
    yields empty output. Existing columns with either name are replaced; all others pass through.
    """
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles)
        for batch in batches:
            predictions = [
                row
                for texts in _decode_in_batches(batch)
                for row in matcher.predict(texts)
            ]
            yield pa.array(predictions, result_type)

    return with_struct_fields(docs, predict_language(to_utf8_bytes(text_column)))
