"""Filter a corpus to candidate passages that may contain repeated windows, with no false negatives.

Shuffling every suffix would multiply the corpus size by the window length. Instead, each window is
keyed by an anchor (minimizer): the short substring whose prefix has the smallest hash. Identical
windows have identical anchors, and adjacent windows usually share one, so there are few anchors. A
window whose anchor occurs only once in the corpus cannot be repeated. The remaining windows are
extracted as passages and verified with a suffix array or suffix tree.

A passage is a row of ``doc``, the ``start`` of its first window in that document, and ``data``. It
represents the windows it fully contains, and no window belongs to two passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import run_lengths, run_starts, mix64, split_batches_by_bytes
from dockcast.llm.frames import (
    document_key,
    deduplicate_by_key,
    stored,
    to_utf8_bytes,
    join_aggregate,
)
from dockcast.llm.repeats.units import SequenceType

DOC_KEY_DDL = "doc struct<id: long, text_hash: long>"
BLOCK_WINDOWS = 2048

_BYTES_PER_BATCH = 1 << 20
# Large odd multipliers, one for each leading symbol hashed to rank candidate anchors.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
_POSITION_BITS = 16
_WINDOWS_PER_BATCH = 1 << _POSITION_BITS - 1


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings, with ``width`` and ``anchor_width`` measured in ``units``."""

    units: SequenceType
    width: int
    anchor_width: int

    def __post_init__(self):
        if not 1 <= self.anchor_width <= self.width <= _WINDOWS_PER_BATCH:
            raise ValueError(
                f"need 1 <= anchor width <= window width <= {_WINDOWS_PER_BATCH}"
            )


def documents_to_passages(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Convert each document to a single passage."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"),
        F.lit(0).alias("start"),
        to_utf8_bytes(text_column).alias("data"),
    )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the ``doc`` key of each document whose full text duplicates an earlier document.

    Exact duplicates add nothing to a suffix index, so each group is indexed once regardless of size.
    """
    digests = stored(
        documents.select("doc", F.sha2("data", 256).alias("digest")), "digests"
    )
    min_ids = digests.groupBy("digest").agg(F.min("doc.id").alias("first"))
    duplicates = join_aggregate(digests, min_ids, ["digest"]).filter(
        F.col("doc.id") > F.col("first")
    )
    return stored(duplicates.select("doc").distinct(), "copies")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_starts(symbols: np.ndarray, config: WindowConfig) -> np.ndarray:
    """Return the start position of each window's anchor, breaking ties by leftmost position."""
    count = len(symbols) - config.anchor_width + 1
    symbols_u32 = symbols.astype(np.uint32)
    multipliers = enumerate(_HASH_MULTIPLIERS[: config.anchor_width])
    hashes = sum(
        symbols_u32[offset : offset + count] * multiplier
        for offset, multiplier in multipliers
    )
    packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        count, dtype=np.uint32
    )
    return _sliding_minimum(packed, config.width - config.anchor_width + 1).astype(
        np.uint16
    )


def _anchor_runs(
    symbols: np.ndarray, bounds: np.ndarray, config: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield batches of runs of consecutive windows that share an anchor.

    Array rows are: text index, anchor hash, run start, run stop, and first and last anchor position.
    """
    weights = mix64(np.arange(1, config.anchor_width + 1, dtype=np.uint64)) | 1
    for offset in range(0, len(symbols) - config.width + 1, _WINDOWS_PER_BATCH):
        chunk = symbols[offset : offset + _WINDOWS_PER_BATCH + config.width - 1]
        anchor_starts = _anchor_starts(chunk, config)
        chunk_bounds = (
            bounds[slice(*bounds.searchsorted([offset, offset + len(anchor_starts)]))]
            - offset
        )
        first = np.sort(np.concatenate((run_starts(anchor_starts), chunk_bounds)))
        text_idx = bounds.searchsorted(first + offset, "right") - 1
        last_window = bounds[text_idx + 1] - config.width - offset
        stop = np.minimum(
            first + run_lengths(first, len(anchor_starts)), last_window + 1
        )
        text_idx, first, stop = (
            column[first < stop] for column in (text_idx, first, stop)
        )

        anchor_pos = anchor_starts[first].astype(np.int64)
        anchor_symbols = sliding_window_view(chunk, config.anchor_width)[anchor_pos]
        anchor = (anchor_symbols.astype(np.uint64, copy=False) @ weights).view(np.int64)
        first_idx = run_starts(text_idx, anchor)
        last_idx = first_idx + run_lengths(first_idx, len(text_idx)) - 1
        positions = np.stack(
            (
                first[first_idx],
                stop[last_idx],
                anchor_pos[first_idx],
                anchor_pos[last_idx],
            )
        )
        yield np.vstack(
            (
                text_idx[first_idx],
                anchor[first_idx],
                positions + offset - bounds[text_idx[first_idx]],
            )
        )


def _anchors(passages: DataFrame, config: WindowConfig) -> DataFrame:
    """Return one row per run of windows ``[first, stop)`` that share an ``anchor``.

    ``place`` and ``last_place`` differ if the anchor occurs more than once in the run. Both are the
    anchor position plus the text hash, so duplicate texts count as a single occurrence.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", _BYTES_PER_BATCH):
            if not (
                runs := list(_anchor_runs(*config.units.symbols(batch["data"]), config))
            ):
                continue
            text_idx, anchor, first, stop, anchor_pos, last_anchor_pos = np.hstack(runs)
            doc = batch["doc"].take(text_idx)
            start = batch["start"].take(text_idx)
            base_offset = doc.field("text_hash").to_numpy() + start.to_numpy()
            yield pa.record_batch(
                {
                    "doc": doc,
                    "start": start,
                    "first": first.astype(np.int32),
                    "stop": stop.astype(np.int32),
                    "anchor": anchor,
                    "place": base_offset + anchor_pos,
                    "last_place": base_offset + last_anchor_pos,
                }
            )

    schema = f"{DOC_KEY_DDL}, start int, first int, stop int, anchor long, place long, last_place long"
    return passages.select("doc", "start", "data").mapInArrow(find_anchors, schema)


def _extract_passages(
    passages: DataFrame, config: WindowConfig, max_windows: int
) -> DataFrame:
    """Extract the sorted ``runs`` from each passage, merging adjacent runs in the same block.

    A run longer than a window indicates text with a short period. It is split into short passages
    because its suffixes form a dependency chain that cannot be vectorized.
    """
    schema = pa.schema({"block": pa.int64(), "start": pa.int32(), "data": pa.binary()})

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", _BYTES_PER_BATCH):
            texts = list(map(config.units, batch["data"].to_pylist()))
            starts = batch["start"].to_pylist()
            row_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            first, stop, block = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            segment_ids = np.cumsum(first != np.roll(stop, 1))
            limit = np.where(stop - first > config.width, config.width, max_windows)
            first_idx = run_starts(row_idx, block, segment_ids, limit)
            last_idx = first_idx + run_lengths(first_idx, len(row_idx)) - 1
            merged_runs = np.column_stack(
                (row_idx, block, limit.clip(max=max_windows), first)
            )[first_idx]
            source_indices, records = [], []
            for text_idx, block_id, step, begin, end in np.column_stack(
                (merged_runs, stop[last_idx])
            ).tolist():
                for offset in range(begin, end, step):
                    data = texts[text_idx].between(
                        offset, min(offset + step, end) + config.width - 1
                    )
                    source_indices.append(text_idx)
                    records.append(
                        {
                            "block": block_id,
                            "start": starts[text_idx] + offset,
                            "data": data,
                        }
                    )
            extracted = pa.RecordBatch.from_pylist(records, schema)
            yield extracted.append_column("doc", batch["doc"].take(source_indices))

    return passages.mapInArrow(
        extract_runs, f"block long, start int, data binary, {DOC_KEY_DDL}"
    )


def find_shared_passages(
    passages: DataFrame,
    config: WindowConfig,
    duplicates: DataFrame | None = None,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return the parts of ``passages`` whose anchors occur more than once, excluding ``duplicates``.

    Each is assigned a ``block``, and identical windows share the same one. The block id identifies
    a range of ``block_windows`` positions in one of the texts containing the anchor. This co-locates
    the windows of a long repeat, so their text is shuffled roughly once.
    """
    anchors = _anchors(passages, config)
    position_cols = F.col("place"), F.col("last_place")
    anchor_bounds = anchors.groupBy("anchor").agg(
        F.min(F.least(*position_cols)).alias("home"),
        F.max(F.greatest(*position_cols)).alias("other"),
    )
    block = F.expr(f"home div {block_windows}")
    shared_anchors = anchor_bounds.filter(F.col("home") != F.col("other")).select(
        "anchor", block.alias("block")
    )
    runs = anchors.join(stored(shared_anchors, "anchors"), "anchor")
    if duplicates is not None:
        runs = runs.join(duplicates, "doc", "anti")
    runs = runs.groupBy("doc", "start").agg(
        F.sort_array(F.collect_set(F.struct("first", "stop", "block"))).alias("runs")
    )
    join_key = F.struct("doc", "start").alias("key")
    texts = deduplicate_by_key(passages.select(join_key, "data"), "key", "data")
    texts_with_runs = texts.join(stored(runs.select(join_key, "runs"), "runs"), "key")
    candidates = _extract_passages(
        texts_with_runs.select("key.*", "data", "runs"), config, block_windows
    )
    return stored(candidates, "passages")


def sort_in_corpus_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort passages by document key and start position."""
    keys = (batch["start"], batch["doc"].field("text_hash"), batch["doc"].field("id"))
    return batch.take(np.lexsort([key.to_numpy() for key in keys]))
