"""Remove repeated word sequences using a prefix-partitioned suffix tree.

Suffixes are grouped by their first word, and a prefix with too many suffixes for one task's memory
is extended until its groups fit (as in Mansour et al. 2011). Each group is a subtree of the
corpus's suffix tree and is built independently. An internal node at full window depth is a repeat,
and every leaf under it except the earliest is a later occurrence. Overlapping occurrences are
merged into maximal repeated spans, so the trees only need to be one window deep.

Suffixes known to reach a leaf before that depth are filtered out first, and the rest are shuffled
once. A single window that is too frequent for one group is split by salting, and the earliest
occurrences from its salted groups are compared in a second, small tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import concat_text_bytes
from dockcast.llm.frames import unique_column_name, stored
from dockcast.llm.repeats.passages import (
    DOC_KEY_DDL,
    WindowConfig,
    sort_in_corpus_order,
    find_exact_duplicates,
    find_shared_passages,
    documents_to_passages,
)
from dockcast.llm.repeats.removal import remove_repeated_spans
from dockcast.llm.repeats.units import WordSequence

# Limits the number of skewed prefixes per length, since they are sent to every task.
_MOST_PREFIXES = 1 << 15
_PROBES_PER_GROUP = 64


@dataclass(frozen=True)
class Subtree:
    """A compacted trie of suffixes. Node 0 is the root and is its own parent."""

    parent: np.ndarray
    depth: np.ndarray
    leaf_parent: np.ndarray

    def later_leaves(self, min_depth: int) -> np.ndarray:
        """Return all but the first leaf of each internal node at least ``min_depth`` words deep."""
        deep_leaves = np.flatnonzero(self.depth[self.leaf_parent] >= min_depth)
        return np.delete(
            deep_leaves, np.unique(self.leaf_parent[deep_leaves], return_index=True)[1]
        )


def build_subtree(suffixes: np.ndarray) -> Subtree:
    """Build the tree top-down, one word at a time. Each input row holds a suffix's word ids."""
    num_suffixes = len(suffixes)
    vocab_size = int(suffixes.max()) + 1
    parent, depth, leaf_parent = np.zeros((3, num_suffixes), np.int64)
    active, num_nodes = np.arange(num_suffixes), 1
    for level, column in enumerate(np.ascontiguousarray(suffixes.T), 1):
        active_parents = leaf_parent[active]
        words = column[active]
        # Extend the edge if all of a node's suffixes share the next word; otherwise branch.
        reference_word = np.empty(num_nodes, words.dtype)
        is_branching = np.zeros(num_nodes, bool)
        reference_word[active_parents] = words
        is_branching[active_parents[words != reference_word[active_parents]]] = True
        diverges = is_branching[active_parents]
        depth[active_parents[~diverges]] = level
        edges, edge_idx, leaf_counts = np.unique(
            active_parents[diverges] * vocab_size + words[diverges],
            return_inverse=True,
            return_counts=True,
        )
        edge_nodes = edges // vocab_size
        internal_edges = np.flatnonzero(leaf_counts > 1)
        children = np.arange(num_nodes, num_nodes + len(internal_edges))
        parent[children], depth[children], edge_nodes[internal_edges] = (
            edge_nodes[internal_edges],
            level,
            children,
        )
        leaf_parent[active[diverges]] = edge_nodes[edge_idx]
        diverges[diverges.nonzero()] = leaf_counts[edge_idx] == 1
        active = active[~diverges]
        num_nodes = num_nodes + len(internal_edges)
    return Subtree(parent[:num_nodes], depth[:num_nodes], leaf_parent)


def _explode_suffix_starts(passages: DataFrame, width: int) -> DataFrame:
    """Return one row per window, with its word index ``skip`` and the passage's word ``offsets``."""

    @F.arrow_udf("array<int>")
    def word_offsets(texts: pa.Array) -> pa.Array:
        data, bounds = concat_text_bytes(texts, b"  ")
        starts = np.flatnonzero(np.roll(data, 1) == ord(" "))
        row_offsets = starts.searchsorted(bounds)
        relative_starts = starts - np.repeat(bounds[:-1], np.diff(row_offsets))
        return pa.ListArray.from_arrays(row_offsets, relative_starts.astype(np.int32))

    window_starts = F.sequence(F.lit(0), F.size("offsets") - 1 - width)
    return passages.withColumn("offsets", word_offsets("data")).withColumn(
        "skip", F.explode(window_starts)
    )


def _first_words(num_words: int) -> Column:
    start, stop = (
        F.col("offsets")[F.col("skip") + word_idx] for word_idx in (0, num_words)
    )
    return F.substr("data", start + 1, stop - start - 1)


def _find_skewed_prefixes(
    passages: DataFrame, lengths: list[int], tree_size: int
) -> dict[int, list]:
    """Map each prefix length to the hashes of prefixes with too many suffixes for one group.

    Group sizes are estimated from a random sample, as in range partitioning. The estimates affect
    only the partitioning, never the result.
    """
    word_count = F.size(F.split(F.col("data").cast("string"), " "))
    num_suffixes = passages.agg(F.sum(word_count - lengths[-1] + 1)).first()[0] or 0
    group_size = max(tree_size, num_suffixes / _MOST_PREFIXES)
    sample_fraction = min(_PROBES_PER_GROUP / group_size, 1.0)
    prefixes = F.array(*(F.xxhash64(_first_words(length)) for length in lengths))
    skewed_prefixes = (
        _explode_suffix_starts(passages, lengths[-1])
        .sample(sample_fraction, seed=0)
        .select(F.posexplode(prefixes).alias("level", "prefix"))
        .groupBy("level", "prefix")
        .count()
        .filter(F.col("count") > sample_fraction * group_size)
        .groupBy("level")
        .agg(F.collect_list("prefix"))
    )
    return {lengths[level]: hashes for level, hashes in skewed_prefixes.collect()}


def _group_suffixes_by_prefix(
    passages: DataFrame, width: int, tree_size: int
) -> DataFrame:
    """Assign each suffix a ``group`` from its shortest non-skewed prefix of 1, 2, 4... words.

    If every prefix is skewed, the group key is salted and the suffix is flagged as ``split``.
    """
    lengths = [*(1 << power for power in range((width - 1).bit_length())), width]
    skewed_prefixes = _find_skewed_prefixes(passages, lengths, tree_size)

    def hash_prefix_unless_skewed(length: int) -> Column:
        prefix = F.xxhash64(_first_words(length))
        return F.when(~prefix.isin(skewed_prefixes.get(length, [])), prefix)

    # Cluster by block: consecutive identical suffixes compress to about one copy in the shuffle.
    clustered = passages.repartitionByRange("block", "doc").sortWithinPartitions(
        "block"
    )
    suffixes = _explode_suffix_starts(clustered, width).select(
        "doc",
        (F.col("start") + F.col("skip")).alias("start"),
        _first_words(width).alias("suffix"),
        F.coalesce(*map(hash_prefix_unless_skewed, lengths)).alias("group"),
    )
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = F.xxhash64(
        "suffix", F.pmod(F.xxhash64("doc", "start"), F.lit(num_partitions))
    )
    return suffixes.withColumns(
        {"split": F.isnull("group"), "group": F.coalesce("group", salted_key)}
    )


def _flag_later_occurrences(suffixes: pa.Array, width: int) -> np.ndarray:
    """Return a mask of suffixes that repeat an earlier window. The input must be in corpus order."""
    encoded = suffixes.dictionary_encode()
    words = pc.split_pattern(encoded.dictionary, " ").flatten().dictionary_encode()
    tree = build_subtree(
        words.indices.to_numpy().reshape(-1, width)[encoded.indices.to_numpy()]
    )
    is_repeat = np.zeros(len(suffixes), bool)
    is_repeat[tree.later_leaves(width)] = True
    return is_repeat


def _find_repeated_suffixes(
    suffixes: DataFrame, width: int, tree_size: int
) -> DataFrame:
    """Return repeat positions, plus first occurrences in salted groups with their ``suffix``.

    Small groups share a tree. When a group spans several trees, the earliest occurrences of each
    tree's last window are carried over to the next, so tree size stays bounded by ``tree_size``.
    """

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for chunk in (
            batch[i : i + tree_size]
            for batch in batches
            for i in range(0, len(batch), tree_size)
        ):
            rows = sort_in_corpus_order(pa.concat_batches([*carryover, chunk]))
            is_repeat = _flag_later_occurrences(rows["suffix"], width)
            repeats = rows.filter(is_repeat)
            first_seen = rows.filter(~is_repeat)
            carryover = [
                first_seen.filter(pc.equal(first_seen["order"], chunk["order"][-1]))
            ]
            null_suffixes = pa.nulls(len(repeats), pa.binary())
            yield repeats.select(["doc", "start"]).append_column(
                "suffix", null_suffixes
            )
            yield first_seen.filter(first_seen["split"]).select(
                ["doc", "start", "suffix"]
            )

    sort_key = F.shiftleft("group", 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("suffix"), 32)
    )
    partitioned = (
        suffixes.repartition("group")
        .withColumn("order", sort_key)
        .sortWithinPartitions("order")
    )
    return stored(
        partitioned.mapInArrow(
            find_repeats, f"{DOC_KEY_DDL}, start int, suffix binary"
        ),
        "verdicts",
    )


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    tree_size: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then position. Words are compared exactly, ignoring the
    whitespace between them. The text column is replaced by the remaining text, with its formatting
    preserved. Adds the original ``n_words``, ``n_removed``, and the maximal removed ``spans`` as
    word offsets. ``tree_size`` is the number of suffixes per subtree; it does not affect the
    result.

    Null text has no words and stays null. Long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get identical results. Empty input gives empty output. Input columns named
    like the added columns are overwritten, and all others pass through.
    """
    config = WindowConfig(WordSequence, min_words, max(2 * min_words // 5, 1))
    documents = documents_to_passages(docs, id_column, text_column)
    duplicates = find_exact_duplicates(documents)
    passages = find_shared_passages(documents, config, duplicates)
    first_pass = _find_repeated_suffixes(
        _group_suffixes_by_prefix(passages, min_words, tree_size), min_words, tree_size
    )
    unresolved = first_pass.dropna(subset="suffix").distinct()
    unresolved = unresolved.withColumns(
        {"group": F.xxhash64("suffix"), "split": F.lit(False)}
    )
    repeats = (
        first_pass.filter(F.isnull("suffix"))
        .union(_find_repeated_suffixes(unresolved, min_words, tree_size))
        .withColumns({"first": F.col("start"), "stop": F.col("start") + 1})
    )
    result_column = unique_column_name(docs, "cut")
    result = F.col(result_column)
    output_columns = {
        text_column: F.when(
            F.col(text_column).isNotNull(), result["kept"].cast("string")
        ),
        "n_words": result["length"],
        "n_removed": result["n_removed"],
        "spans": result["spans"],
    }
    result_df = remove_repeated_spans(
        docs, repeats, duplicates, config, id_column, text_column, result_column
    )
    return result_df.withColumns(output_columns).drop(result_column)
