"""Bloom filter cascade for exact membership tests over a known universe, in a few bits per key.

The first level encodes the member keys. The second encodes the first level's false positives among
the rest of the universe, the third encodes the members that pass the second, and so on until a
level has no false positives (Larisch et al. 2017). A key is a member if it passes an odd number of
levels. Keys are hashed on the executors, and only the filter bits are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockcast.llm.arrays import mix64
from dockcast.llm.frames import stored

# Each hash function halves the false positive rate. The first level uses more of them because it
# is probed with the entire universe.
_FIRST_HASHES, _LATER_HASHES = 10, 5


class CascadeTooLargeError(ValueError):
    """Raised when the filters would exceed the memory limit."""


def _bit_positions(
    keys: pa.Array, depth: int, num_hashes: int, num_words: int
) -> Iterator[tuple]:
    """Yield the word indices and bit masks of ``keys`` for each hash function."""
    hashes = np.fromiter(
        map(xxh64_intdigest, keys.to_pylist(), repeat(depth)), np.uint64, len(keys)
    )
    for _ in range(num_hashes):
        hashes = mix64(hashes + 1)
        yield (hashes >> 6) % num_words, np.uint64(1) << (hashes & 63)


@dataclass(frozen=True)
class BloomFilterLevel:
    """A single Bloom filter, seeded by ``depth`` so that levels have different false positives."""

    depth: int
    hashes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys whose bits are all set."""
        positions = _bit_positions(keys, self.depth, self.hashes, len(self.words))
        return np.logical_and.reduce(
            [self.words[word] & bit != 0 for word, bit in positions]
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership filter that is exact for keys in the universe it was built from."""

    levels: tuple[BloomFilterLevel, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the binary ``keys`` that are members."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def _build_level(
    keys: DataFrame, depth: int, num_hashes: int, num_words: int
) -> BloomFilterLevel:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.uint64)
        for batch in batches:
            for word, bit in _bit_positions(batch["key"], depth, num_hashes, num_words):
                np.bitwise_or.at(words, word, bit)
        nonzero = np.flatnonzero(words)
        yield pa.record_batch({"word": nonzero, "bits": words[nonzero].view(np.int64)})

    partial_filters = keys.mapInArrow(set_bits, "word long, bits long")
    merged = (
        partial_filters.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilterLevel(depth, num_hashes, words.view(np.uint64))


def _filter_by_level(keys: DataFrame, level: BloomFilterLevel) -> DataFrame:
    @F.arrow_udf("boolean")
    def passes_level(batch: pa.Array) -> pa.Array:
        return pa.array(level.passes(batch))

    return keys.filter(passes_level("key"))


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomFilterCascade:
    """Build a cascade from two DataFrames, each with a non-null binary ``key`` column.

    The universe is scanned once, and only the few keys that pass the first level are shuffled.
    """
    levels, total_bytes = [], 0
    included = stored(members.distinct(), "keys")
    excluded = universe
    while num_keys := included.count():
        num_hashes = _LATER_HASHES if levels else _FIRST_HASHES
        num_words = ceil(num_keys * num_hashes / log(2) / 64)
        if (total_bytes := total_bytes + 8 * num_words) > max_bytes:
            raise CascadeTooLargeError(f"the filters need more than {max_bytes} bytes")
        level = _build_level(included, len(levels), num_hashes, num_words)
        false_positives = (
            _filter_by_level(excluded, level)
            if levels
            else _filter_by_level(excluded, level).subtract(included)
        )
        levels.append(level)
        included, excluded = stored(false_positives, "keys"), included
    return BloomFilterCascade(tuple(levels))
