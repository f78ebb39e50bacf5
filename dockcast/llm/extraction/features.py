"""Build each block's feature vector from its tag path, hashed words and structural features."""

from collections import Counter
from collections.abc import Iterable, Iterator
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.llm.arrays import concat_text_bytes, hash_spans, find_word_bounds
from dockcast.llm.extraction.blocks import Block

_WORD_BUCKETS = 32
_NUM_STRUCTURAL_FEATURES = 8
_BLOCKS_PER_BATCH = 2048


def _get_path_tokens(block: Block) -> list[str]:
    return [f"={block.element.tag}", *block.element.path]


def build_vocabulary(pages: Iterable[list[Block]], size: int) -> dict[str, int]:
    """Map the top ``size`` path tokens by document frequency to feature indices."""
    counts = Counter(
        token for page in pages for token in set().union(*map(_get_path_tokens, page))
    )
    ranked = sorted(counts, key=lambda token: (-counts[token], token))
    return {token: index for index, token in enumerate(ranked[:size])}


def _structural_features(page: list[Block]) -> Iterator[tuple]:
    """Yield features that need no semantic markup, such as length, link density and text share."""
    total_prose = max(
        sum(len(block.text) * (1 - block.link_share) for block in page), 1
    )
    for prev_block, block in zip([*page[:1], *page], page, strict=False):
        element = block.element
        prev_element = prev_block.element
        yield (
            log1p(len(block.text)) / 3 - 1.5,
            block.link_share,
            block.text[-1] in ".!?。",
            "©" in block.text,
            (element.container or element).prose / total_prose,
            element is prev_element,
            element.container is prev_element.container,
            max(-1, min(1, (element.depth - prev_element.depth) / 3)),
        )


def _word_bucket_frequencies(blocks: list[Block]) -> np.ndarray:
    texts = pc.ascii_lower(pa.array([block.text for block in blocks])).cast(pa.binary())
    data, bounds = concat_text_bytes(texts, b" ")
    starts, ends = find_word_bounds(data)
    words_per_block = np.diff(starts.searchsorted(bounds))
    buckets = (hash_spans(data, starts, ends) & _WORD_BUCKETS - 1).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, words_per_block) + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS)
    return counts.reshape(len(blocks), -1) / words_per_block[:, None]


def vectorize_blocks(
    pages: list[list[Block]], vocabulary: dict[str, int]
) -> Iterator[np.ndarray]:
    """Yield feature vectors in bounded batches, with one row per block in page order."""
    blocks = [block for page in pages for block in page]
    structural = [features for page in pages for features in _structural_features(page)]
    for offset in range(0, len(blocks), _BLOCKS_PER_BATCH):
        batch = blocks[offset : offset + _BLOCKS_PER_BATCH]
        vectors = np.zeros(
            (len(batch), len(vocabulary) + _WORD_BUCKETS + _NUM_STRUCTURAL_FEATURES),
            np.float32,
        )
        num_features = vectors.shape[1]
        vectors.flat[
            [
                row * num_features + vocabulary[token]
                for row, block in enumerate(batch)
                for token in _get_path_tokens(block)
                if token in vocabulary
            ]
        ] = 1
        vectors[:, len(vocabulary) : -_NUM_STRUCTURAL_FEATURES] = (
            _word_bucket_frequencies(batch)
        )
        vectors[:, -_NUM_STRUCTURAL_FEATURES:] = structural[
            offset : offset + _BLOCKS_PER_BATCH
        ]
        yield vectors
