"""Detect benchmark contamination by comparing items with item-sized sliding windows of documents.

A window is a leak if the Jaccard similarity between its shingles and an item's, weighted by shingle
frequency, reaches a threshold. An index of the items' shingles prunes the windows with too little
overlap to reach it, and the remaining candidates are compared exactly.

The benchmark is shipped to the executors, so document text is never shuffled. A benchmark above the
configured size is split into shards, with one corpus scan per shard.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dockcast.llm.arrays import (
    expand_ranges,
    concat_text_bytes,
    slice_by_size,
    hash_spans,
    find_true_runs,
    hash_windows,
)
from dockcast.llm.frames import (
    document_key,
    with_running_totals,
    unique_column_name,
    stored,
    to_utf8_bytes,
)
from dockcast.llm.hamming import HammingIndex, window_fingerprints
from dockcast.llm.overlap import OverlapIndex

_BYTES_PER_BATCH = 1 << 20
_PROBES_PER_BATCH = 1 << 22
# Index overhead of an item's block variants, expressed in equivalent bytes of text.
_ITEM_OVERHEAD_BYTES = 256
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak matching criteria and the size of the benchmark shard that a task holds in memory.

    Words are case-insensitive runs of letters and digits. Items shorter than ``shingle_words``
    words are too generic to indicate contamination and never match.

    By default, every window that reaches ``min_similarity`` is found. Setting ``radius`` enables an
    approximate search of only the windows whose SimHash is within that Hamming distance of an item's.
    """

    shingle_words: int = 5
    radius: int | None = None
    min_similarity: float = 0.8
    shard_bytes: int = 4 << 20


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and the word offsets of the texts."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, bounds = concat_text_bytes(
        pc.replace_substring(normalized, "ß", "ss").cast(pa.binary()), b" "
    )
    starts, ends = find_true_runs(
        (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    )
    return hash_windows(hash_spans(data, starts, ends), width), np.searchsorted(
        starts, bounds
    )


class _FingerprintIndex:
    """An index of items by shingle count and SimHash, built from their concatenated shingles."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, radius: int):
        self._by_size, starts = {}, sizes.cumsum() - sizes
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes == size)
            item_shingles = shingles[
                expand_ranges(starts[item_indices], sizes[item_indices])
            ]
            fingerprints = window_fingerprints(item_shingles, [size])[0][::size].copy()
            self._by_size[size] = item_indices, HammingIndex(fingerprints, radius)

    def windows(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, size, item index)`` for each window within an item's Hamming radius."""
        sizes = list(self._by_size)
        stride = _PROBES_PER_BATCH // len(sizes)
        for offset in range(0, len(shingles), stride):
            fingerprints = window_fingerprints(
                shingles[offset : offset + stride + sizes[-1]], sizes
            )
            for size, probes in zip(sizes, fingerprints, strict=True):
                item_indices, index = self._by_size[size]
                for start, match_idx in sorted(index.near(probes[:stride])):
                    yield offset + start, size, item_indices[match_idx]


class _BenchmarkShard:
    """A shard of benchmark items, with an index over those that have at least one shingle."""

    def __init__(self, items: list[tuple], config: LeakSearchConfig):
        self._search = config
        self._ids = [item_id for item_id, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        self._shingles, self._bounds = hash_shingles(texts, config.shingle_words)
        sizes = np.diff(self._bounds) - config.shingle_words + 1
        self._indexed = np.flatnonzero(sizes > 0)
        sizes = sizes[sizes > 0]
        item_shingles = self._shingles[
            expand_ranges(self._bounds[self._indexed], sizes)
        ]
        if config.radius is None:
            self._index = OverlapIndex(item_shingles, sizes, config.min_similarity)
        else:
            self._index = _FingerprintIndex(item_shingles, sizes, config.radius)

    def _candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, size, item index)`` for each candidate window."""
        if len(self._indexed):
            for start, size, match_idx in self._index.windows(shingles):
                yield start, size, self._indexed[match_idx]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the best-matching window of every item found in it."""
        extra_words = self._search.shingle_words - 1
        shingles, bounds = hash_shingles(texts, self._search.shingle_words)
        best_matches = [{} for _ in range(len(texts))]
        for start, size, item in self._candidates(shingles):
            row = bounds.searchsorted(start, "right") - 1
            best_similarity = best_matches[row].get(item, (0.0,))[0]
            if best_similarity == 1 or start + size + extra_words > bounds[row + 1]:
                continue
            window_counts = Counter(shingles[start : start + size].tolist())
            item_counts = Counter(self._shingles[self._bounds[item] :][:size].tolist())
            overlap = (window_counts & item_counts).total()
            similarity = overlap / (2 * size - overlap)
            if (
                similarity >= self._search.min_similarity
                and similarity > best_similarity
            ):
                best_matches[row][item] = (
                    similarity,
                    start - bounds[row],
                    size + extra_words,
                )
        return [
            [(self._ids[item], *matches[item]) for item in sorted(matches)]
            for matches in best_matches
        ]


def _find_shard_leaks(
    text_column: str, items: DataFrame, config: LeakSearchConfig
) -> Column:
    """Return a column listing the leaks of one shard's ``items`` in ``text_column``."""
    table = items.select("item_id", "text").toArrow().sort_by("item_id")
    shard = list(
        zip(table["item_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
    window_fields = {
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
    return_type = pa.list_(
        pa.struct({"item_id": table["item_id"].type, **window_fields})
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def benchmark_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BenchmarkShard(shard, config)
        for texts in batches:
            chunks = slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH)
            yield pa.array(
                [leaks for chunk in chunks for leaks in index.leaks(texts[chunk])],
                return_type,
            )

    return benchmark_leaks(F.make_valid_utf8(to_utf8_bytes(text_column).cast("string")))


def _split_into_shards(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed ``shard_bytes`` by less than one item."""
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    items = items.dropna(subset="text").distinct()
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    order_by = [F.octet_length("text"), F.col("text"), F.col("item_id")]
    running_totals = with_running_totals(
        items.withColumn("all", F.lit(0)), ["all"], order_by, {"end": item_bytes}
    )
    sharded = stored(
        running_totals.withColumn("shard", F.floor(F.col("end") / shard_bytes)),
        "benchmark",
    )
    return [
        sharded.filter(F.col("shard") == shard)
        for shard in range(total_bytes // shard_bytes + 1)
    ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaks_column: str = "leaks",
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each entry has the ``item_id`` and the ``similarity``, ``first_word`` (zero-based) and
    ``n_words`` of the best-matching window, with ties going to the earliest. Verbatim items are
    always found, regardless of case and punctuation. Edited items that reach the similarity
    threshold are also always found, unless a radius is set.

    Null and empty texts on either side never match, nor does an item longer than the document. Long
    texts are not truncated. Duplicate documents get identical results, and duplicate items count
    once. An empty benchmark produces empty lists, and an empty corpus produces no rows. All input
    columns are preserved, except that an existing ``leaks_column`` is overwritten.
    """
    config = config or LeakSearchConfig()
    shards = _split_into_shards(benchmark, config.shard_bytes)
    if len(shards) == 1:
        return docs.withColumn(
            leaks_column, _find_shard_leaks(text_column, shards[0], config)
        )
    join_key = unique_column_name(docs, "key")
    temp_column = unique_column_name(docs, f"{leaks_column}_found")
    keyed_docs = docs.withColumn(join_key, document_key(id_column, text_column))
    shard_leaks = (
        keyed_docs.select(
            join_key,
            F.explode(_find_shard_leaks(text_column, shard, config)).alias(temp_column),
        )
        for shard in shards
    )
    all_leaks = reduce(
        DataFrame.union, (stored(leaks, "leaks") for leaks in shard_leaks)
    )
    leaks_by_doc = all_leaks.groupBy(join_key).agg(
        F.array_sort(F.collect_set(temp_column)).alias(temp_column)
    )
    joined = keyed_docs.join(leaks_by_doc, join_key, "left")
    return joined.withColumn(leaks_column, F.coalesce(temp_column, F.array())).drop(
        join_key, temp_column
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds a leak, leaving the columns unchanged."""
    leaks_column = unique_column_name(docs, "leaks")
    annotated = find_leaks(
        docs, benchmark, config, id_column, text_column, leaks_column
    )
    return annotated.filter(F.size(leaks_column) == 0).drop(leaks_column)
