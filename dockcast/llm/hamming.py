"""Sliding-window SimHash fingerprints and Hamming radius search."""

from collections.abc import Iterator

import numpy as np

from dockcast.llm.arrays import expand_ranges, slice_by_size

_BLOCKS = 4
# Mask over a probe's four flag bytes that selects bit k of byte k.
_OWN_BLOCK_FLAGS = 0x08040201
_WINDOWS_PER_BATCH = 1 << 13
_LOOKUPS_PER_BATCH = 1 << 15
_CANDIDATES_PER_BATCH = 1 << 20

# Bit-sliced vote counters: array k is the bit plane holding bit k of each window's 64 counts.
Votes = list[np.ndarray]


def _merge_window_votes(
    left: Votes, left_size: int, right: Votes, right_size: int
) -> Votes:
    """Add the votes of each ``left_size`` window and the ``right_size`` window that follows it."""
    right = [plane[left_size:] for plane in right]
    longer, shorter = sorted(
        ([plane[: len(right[0])] for plane in left], right), key=len
    )[::-1]
    total = [longer[0] ^ shorter[0]]
    carry = longer[0] & shorter[0]
    for bit, plane in enumerate(longer[1:], 1):
        if bit < len(shorter):
            partial_sum = plane ^ shorter[bit]
            total.append(partial_sum ^ carry)
            carry = (partial_sum & carry) | (plane & shorter[bit])
        else:
            total.append(plane ^ carry)
            carry &= plane
    return [*total, carry][: (left_size + right_size).bit_length()]


def _majority_bits(votes: Votes, window_size: int) -> np.ndarray:
    """Return the bits that received more than half of ``window_size`` votes."""
    threshold = window_size // 2 + 1
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    majority = votes[lowest_set_bit].copy()
    for bit in range(lowest_set_bit + 1, len(votes)):
        combine = np.bitwise_and if threshold >> bit & 1 else np.bitwise_or
        combine(majority, votes[bit], out=majority)
    return majority


def _iter_window_fingerprints(
    shingles: np.ndarray, sizes: list[int]
) -> Iterator[np.ndarray]:
    """Yield fingerprints per window size, extending the previous size in power-of-two steps."""
    pow2_votes = [[shingles]]
    votes, current_size = pow2_votes[0], 1
    for size in sizes:
        while current_size < size:
            exponent = (size - current_size).bit_length() - 1
            while len(pow2_votes) <= exponent:
                half_size = 1 << len(pow2_votes) - 1
                pow2_votes.append(
                    _merge_window_votes(
                        pow2_votes[-1], half_size, pow2_votes[-1], half_size
                    )
                )
            votes = _merge_window_votes(
                votes, current_size, pow2_votes[exponent], 1 << exponent
            )
            current_size = current_size + (1 << exponent)
        yield _majority_bits(votes, size)


def window_fingerprints(shingles: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Compute the SimHash of every window of shingle hashes for each of the ascending ``sizes``."""
    rows = zip(np.empty((len(sizes), len(shingles)), np.uint64), sizes, strict=True)
    fingerprints = [row[size - 1 :] for row, size in rows]
    stride = max(_WINDOWS_PER_BATCH, sizes[-1])
    for start in range(0, len(shingles), stride):
        chunks = _iter_window_fingerprints(
            shingles[start : start + stride + sizes[-1] - 1], sizes
        )
        for output, chunk in zip(fingerprints, chunks, strict=True):
            output[start : start + stride] = chunk[:stride]
    return fingerprints


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within ``radius`` bits of a probe.

    A matching pair differs by at most ``radius // 4`` bits in one of four 16-bit blocks (Norouzi et
    al. 2012). Each fingerprint is indexed under every value within that distance of each of its
    blocks, so a probe needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << 16)) <= radius // _BLOCKS
        )
        variants = (fingerprints.view(np.uint16)[:, None] ^ flip_masks).ravel()
        fingerprint_idx, block_idx = np.divmod(
            np.arange(len(variants)) // len(flip_masks), _BLOCKS
        )
        self._listed_in = np.zeros(1 << 16, np.uint8)
        np.bitwise_or.at(self._listed_in, variants, (1 << block_idx).astype(np.uint8))
        keys = (variants * _BLOCKS + block_idx).astype(np.int32)
        self._members = fingerprint_idx[np.argsort(keys)].astype(np.int32)
        self._keys, counts = np.unique(keys, return_counts=True)
        self._bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)

    def _listed(self, block_values: np.ndarray) -> np.ndarray:
        """Return the indices of the probe block values that have a non-empty bucket."""
        flags = np.empty(len(block_values), np.uint8)
        for start in range(0, len(block_values), _LOOKUPS_PER_BATCH):
            batch = slice(start, start + _LOOKUPS_PER_BATCH)
            self._listed_in.take(block_values[batch], mode="wrap", out=flags[batch])
        masked_flags = flags.view("<u4") & _OWN_BLOCK_FLAGS
        probe_idx = np.flatnonzero(masked_flags != 0)
        flag_idx = np.flatnonzero(masked_flags[probe_idx].view(np.uint8) != 0)
        return probe_idx[flag_idx >> 2] << 2 | flag_idx & 3

    def near(self, probes: np.ndarray) -> set[tuple[int, int]]:
        """Return all (probe index, fingerprint index) pairs within the Hamming radius."""
        block_values = probes.view(np.uint16)
        hits = self._listed(block_values)
        keys = block_values[hits].astype(np.int32) * _BLOCKS + (
            hits & _BLOCKS - 1
        ).astype(np.int32)
        buckets = self._keys.searchsorted(keys)
        offsets = self._bounds[buckets]
        counts = self._bounds[buckets + 1] - offsets
        pairs = set()
        for batch in slice_by_size(counts, _CANDIDATES_PER_BATCH):
            probe_idx = np.repeat(hits[batch] // _BLOCKS, counts[batch])
            candidate_idx = self._members[expand_ranges(offsets[batch], counts[batch])]
            is_match = (
                np.bitwise_count(probes[probe_idx] ^ self._prints.take(candidate_idx))
                <= self._radius
            )
            pairs.update(
                zip(
                    probe_idx[is_match].tolist(),
                    candidate_idx[is_match].tolist(),
                    strict=True,
                )
            )
        return pairs
