"""Candidate generation for windows that may share enough shingles to match an indexed item."""

from collections.abc import Iterator

import numpy as np

from dockcast.llm.arrays import expand_ranges


class OverlapIndex:
    """Generates item-sized candidate windows, including all that meet ``min_similarity``.

    ``shingles`` holds the concatenated items, and ``sizes`` gives each item's shingle count (at
    least one). If a matching window can lack at most k of an item's shingles, it must contain at
    least one of any k + 1 (prefix filtering, Chaudhuri et al. 2006). The prefix consists of the
    item's rarest shingles, so phrases shared by many items generate few candidates.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, min_similarity: float):
        # The epsilon stops rounding error from raising the required overlap right at the threshold.
        min_overlap = np.ceil(2 * sizes * min_similarity / (1 + min_similarity) - 1e-6)
        self._sizes = sizes
        self._needed = min_overlap.astype(np.int64).clip(1, sizes)
        self._values, codes, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        item_ids = np.arange(len(sizes)).repeat(sizes)
        rarest_first = np.lexsort((counts[codes], item_ids))
        prefix_idx = rarest_first[
            expand_ranges(sizes.cumsum() - sizes, sizes - self._needed + 1)
        ]
        self._items, self._anchors = np.unique(
            [item_ids[prefix_idx], codes[prefix_idx]], axis=1
        )
        self._bounds = self._items.searchsorted(np.arange(len(sizes) + 1))

    def windows(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, size, item id) for windows with a prefix shingle and enough indexed shingles.

        Each item's windows are yielded in ascending order, without duplicates.
        """
        codes = self._values.searchsorted(shingles)
        is_indexed = self._values.take(codes, mode="clip") == shingles
        indexed_cumsum = np.concatenate(([0], is_indexed.cumsum()))
        positions = np.flatnonzero(is_indexed)[np.argsort(codes[is_indexed])]
        counts = np.bincount(codes[is_indexed], minlength=len(self._values))
        offsets = counts.cumsum() - counts
        for item_id in np.unique(self._items[counts[self._anchors] > 0]).tolist():
            size = int(self._sizes[item_id])
            prefix_codes = self._anchors[
                self._bounds[item_id] : self._bounds[item_id + 1]
            ]
            hits = np.sort(
                positions[expand_ranges(offsets[prefix_codes], counts[prefix_codes])]
            )
            new_window_counts = np.minimum(np.diff(hits, prepend=-1), size)
            starts = expand_ranges(hits - new_window_counts + 1, new_window_counts)
            starts = starts[starts + size <= len(shingles)]
            has_min_overlap = (
                indexed_cumsum[starts + size] - indexed_cumsum[starts]
                >= self._needed[item_id]
            )
            for start in starts[has_min_overlap].tolist():
                yield start, size, item_id
