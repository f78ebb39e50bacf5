"""Array steps for the NumPy code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed.nonzero()[0]


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """The lengths of the runs that begin at ``starts`` and together cover ``total`` elements."""
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], total
    return ends - starts


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` sum to ``budget`` at most, or that hold one element."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right"))
        yield slice(start, start := max(stop, start + 1))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds ``budget`` bytes of ``column`` at most, or one row."""
    for batch in batches:
        for part in slice_by_size(pc.binary_length(batch[column]).to_numpy(), budget):
            yield batch[part]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Repack rows sorted by ``key`` into batches of whole groups.

    A batch holds ``budget`` bytes of ``column`` at most, or a single group.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not len(rows):
            continue
        starts = run_starts(rows[key].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(rows[column]).to_numpy(), starts)
        *complete, last = slice_by_size(sizes, budget)
        for part in complete:
            yield rows[starts[part.start] : starts[part.stop]]
        held = rows[starts[last.start] :]
    if held is not None:
        yield held


def concat_text_bytes(
    texts: pa.Array, separator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, with ``separator`` after each text, and the ``len(texts) + 1`` text bounds."""
    data = np.frombuffer(separator.join([*texts.to_pylist(), b""]), np.uint8)
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + len(separator)
    return data, np.concatenate(([0], np.cumsum(lengths)))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of bytes other than ASCII white space."""
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one. These are the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        left = left.astype(np.uint64)
        return mix64((eights[at] << (64 - 8 * np.minimum(left, 8))) + left * _HASH_BASE)

    hashes = read(starts, ends - starts)
    long = np.flatnonzero(ends - starts > 8)
    further = (ends[long] - starts[long] - 1) // 8
    span = np.repeat(long, further)
    at = starts[span] + 8 * expand_ranges(1, further)
    np.add.at(hashes, span, read(at, ends[span] - at))
    return hashes


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols, in ``log2(width)`` array steps."""
    hashes, covered = symbols.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step] * pow(_HASH_BASE, covered, 1 << 64)
        left ^= left >> 29
        left += hashes[step:]
        hashes, covered = left, covered + step
    return mix64(hashes)
