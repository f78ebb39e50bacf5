"""Byte-level and word-level text representations for repeat detection."""

import numpy as np
import pyarrow as pa

from dockcast.llm.arrays import concat_text_bytes, hash_spans, find_word_bounds


class ByteSequence:
    """A text as a sequence of UTF-8 bytes."""

    def __init__(self, data: bytes):
        self._data = data

    def __len__(self) -> int:
        return len(self._data)

    @staticmethod
    def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one integer code per unit, plus the text boundaries. Equal units share a code."""
        return concat_text_bytes(texts, b"")

    def between(self, start: int, stop: int) -> bytes:
        """Return the units in ``[start, stop)`` in a canonical form for equality comparison."""
        return self._data[start:stop]

    def without(self, spans: np.ndarray) -> bytes:
        """Return the text with ``spans`` removed. Spans must be sorted, disjoint (start, stop) rows."""
        retained_spans = np.concatenate(
            ([0], spans.ravel(), [len(self._data)])
        ).reshape(-1, 2)
        return b"".join(
            self._data[start:stop] for start, stop in retained_spans.tolist()
        )


class WordSequence(ByteSequence):
    """A text as a sequence of words separated by ASCII whitespace."""

    def __init__(self, data: bytes):
        super().__init__(data)
        self._starts = np.append(
            find_word_bounds(np.frombuffer(data, np.uint8))[0], len(data)
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    @staticmethod
    def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = concat_text_bytes(texts, b" ")
        starts, ends = find_word_bounds(data)
        return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)

    def between(self, start: int, stop: int) -> bytes:
        return b" ".join(self._data[self._starts[start] : self._starts[stop]].split())

    def without(self, spans: np.ndarray) -> bytes:
        """Return the text without the words in ``spans`` and their trailing whitespace."""
        return super().without(self._starts[spans])


SequenceType = type[ByteSequence]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into (start, stop) rows. Spans must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return np.column_stack(
        (
            np.append(starts[:1], starts[1:][has_gap]),
            np.append(max_stops[:-1][has_gap], max_stops[-1:]),
        )
    )
