"""Remove repeated byte strings using suffix arrays built by Lyndon grouping.

Candidate passages are partitioned into blocks so that identical windows are co-located. Each task
builds suffix arrays over whole blocks. Suffixes that start with the same window are adjacent in the
array, and all but the earliest occurrence are repeats.

A skewed block that is too large for one array, such as a footer shared by a third of the corpus, is
split by salting. Each part is deduplicated locally, and the remaining windows are repartitioned by
their full content. This repeats until no block needs splitting.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import (
    expand_ranges,
    concat_text_bytes,
    run_lengths,
    run_starts,
    find_true_runs,
    rebatch_by_group,
)
from dockcast.llm.frames import unique_column_name, stored
from dockcast.llm.repeats.lyndon import build_suffix_array
from dockcast.llm.repeats.passages import (
    BLOCK_WINDOWS,
    DOC_KEY_DDL,
    WindowConfig,
    sort_in_corpus_order,
    find_exact_duplicates,
    find_shared_passages,
    documents_to_passages,
)
from dockcast.llm.repeats.removal import remove_repeated_spans
from dockcast.llm.repeats.units import ByteSequence

_COMPARISON_BATCH_SIZE = 1 << 19
# Blocks that start in the same byte range of this size share a suffix array.
_SHARED_ARRAY_BYTES = 1 << 13


def _assign_suffix_array_ids(passages: pa.RecordBatch) -> np.ndarray:
    """Return the suffix array id of each passage. The input must be sorted by ``part``."""
    sizes = pc.binary_length(passages["data"]).to_numpy()
    part_starts = run_starts(passages["part"].to_numpy())
    array_ids = (sizes.cumsum() - sizes)[part_starts] // _SHARED_ARRAY_BYTES
    return array_ids.repeat(run_lengths(part_starts, len(sizes)))


def _earliest_starts(
    data: np.ndarray, suffix_array: np.ndarray, width: int
) -> np.ndarray:
    """Return the earliest start of each distinct ``width``-byte window in ``suffix_array``."""
    windows = sliding_window_view(data, width)
    step = max(_COMPARISON_BATCH_SIZE // width, 1)
    is_group_start = np.ones(len(suffix_array), bool)
    for offset in range(1, len(suffix_array), step):
        chunk = windows[suffix_array[offset - 1 : offset + step]]
        is_group_start[offset : offset + step] = (chunk[1:] != chunk[:-1]).any(axis=1)
    return np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))


def _find_repeats_in_blocks(
    passages: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of repeated windows, then unresolved ranges of salted blocks with their ``data``."""
    passages = sort_in_corpus_order(
        passages.append_column("array", _assign_suffix_array_ids(passages))
    )
    data, bounds = concat_text_bytes(passages["data"], b"\0")
    lengths = np.diff(bounds)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[expand_ranges(bounds[:-1], lengths - width)] = True
    is_salted = is_repeat & np.repeat(
        passages["split"].to_numpy(zero_copy_only=False), lengths
    )
    # Index each distinct passage once, since duplicates would only add later occurrences.
    unique_idx = np.unique(
        passages["data"].dictionary_encode().indices, return_index=True
    )[1]
    array_ids = passages["array"].to_numpy()
    unique_idx = unique_idx[np.argsort(array_ids[unique_idx], kind="stable")]
    positions = expand_ranges(bounds[unique_idx], lengths[unique_idx])
    split_points = lengths[unique_idx].cumsum()[
        run_starts(array_ids[unique_idx])[1:] - 1
    ]
    suffix_array = positions[build_suffix_array(data[positions], split_points)]
    is_repeat[_earliest_starts(data, suffix_array[is_repeat[suffix_array]], width)] = (
        False
    )
    for mask, include_data in ((is_repeat, False), (is_salted & ~is_repeat, True)):
        first, stop = find_true_runs(mask)
        row_idx = bounds.searchsorted(first, "right") - 1
        offset = passages["start"].to_numpy()[row_idx] - bounds[row_idx]
        spans = zip(first, stop + width - 1, strict=True)
        texts = [
            data[start:end].tobytes() if include_data else None for start, end in spans
        ]
        yield pa.record_batch(
            {
                "doc": passages["doc"].take(row_idx),
                "first": (first + offset).astype(np.int32),
                "stop": (stop + offset).astype(np.int32),
                "data": pa.array(texts, pa.binary()),
            }
        )


def _find_repeated_windows(
    passages: DataFrame, width: int, array_bytes: int
) -> DataFrame:
    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "part", "data", array_bytes):
            yield from _find_repeats_in_blocks(batch, width)

    num_parts = F.ceil(F.sum(F.length("data")) / array_bytes).alias("parts")
    skewed_blocks = stored(
        passages.groupBy("block").agg(num_parts).filter(F.col("parts") > 1), "blocks"
    )
    salt = F.pmod(F.xxhash64("doc", "start"), F.col("parts"))
    salted = passages.join(skewed_blocks, "block", "left").select(
        F.xxhash64("block", salt).alias("part"),
        F.col("parts").isNotNull().alias("split"),
        "doc",
        "start",
        "data",
    )
    partitioned = salted.repartition("part").sortWithinPartitions("part")
    return stored(
        partitioned.mapInArrow(
            find_repeats, f"{DOC_KEY_DDL}, first int, stop int, data binary"
        ),
        "verdicts",
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    array_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then position. The text column is replaced by the
    remaining text, with U+FFFD for partially removed characters. Adds the exact ``kept_bytes``, the
    original ``n_bytes``, ``n_removed``, and the maximal removed ``spans``. ``array_bytes`` is the
    amount of text sorted at once, which needs about 100 times that much memory; it does not affect
    the result.

    Null text is treated as empty and stays null. Long texts are not truncated. Null ids sort last,
    and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and get identical results. Empty input gives empty output. Input columns
    named like the added columns are overwritten, and all others pass through.
    """
    config = WindowConfig(ByteSequence, min_bytes, max(2 * min_bytes // 5, 1))
    # A block's distinct windows fill at most half an array, so splitting always finds repeats.
    block_windows = min(array_bytes // (2 * min_bytes), BLOCK_WINDOWS)
    if block_windows < 1:
        raise ValueError("array_bytes must be at least twice min_bytes")
    documents = documents_to_passages(docs, id_column, text_column)
    duplicates = find_exact_duplicates(documents)
    passages = find_shared_passages(documents, config, duplicates, block_windows)
    repeat_dfs = []
    while True:
        window_ranges = _find_repeated_windows(passages, min_bytes, array_bytes)
        repeat_dfs.append(window_ranges.filter(F.col("data").isNull()))
        unresolved = window_ranges.dropna(subset="data").withColumnRenamed(
            "first", "start"
        )
        if unresolved.isEmpty():
            break
        full_anchor_config = replace(config, anchor_width=min_bytes)
        passages = find_shared_passages(
            unresolved, full_anchor_config, block_windows=block_windows
        )

    result_column = unique_column_name(docs, "cut")
    repeats = reduce(DataFrame.union, repeat_dfs)
    result = F.col(result_column)
    text = F.when(
        F.col(text_column).isNotNull(), F.make_valid_utf8(result["kept"].cast("string"))
    )
    output_columns = {
        text_column: text,
        "kept_bytes": result["kept"],
        "n_bytes": result["length"],
        "n_removed": result["n_removed"],
        "spans": result["spans"],
    }
    result_df = remove_repeated_spans(
        docs, repeats, duplicates, config, id_column, text_column, result_column
    )
    return result_df.withColumns(output_columns).drop(result_column)
