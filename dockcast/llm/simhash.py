"""Near-duplicate detection using SimHash, indexed by deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Replacing that bit with a wildcard makes the segments equal.
Each fingerprint is therefore indexed under every single-wildcard variant of every segment. An
equi-join on the variants finds all candidate pairs, whose Hamming distance is then verified.

Exact duplicates share a fingerprint and are indexed once. A skewed bucket, where too many distinct
fingerprints share a variant, is split by applying the same scheme to its unmasked bits. No matches
are lost.

These tables grow with the corpus and take many times their file size in memory, so they use
sort-merge joins and are never broadcast.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockcast.llm.components import find_connected_components, build_spanning_edges
from dockcast.llm.frames import (
    document_key,
    deduplicate_by_key,
    unique_column_name,
    stored,
    to_utf8_bytes,
    join_aggregate,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text column as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half the shingles. Text shorter than ``shingle_words`` is a single
    shingle; null text or text without words has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(to_utf8_bytes(text_column))


def _explode_wildcard_variants(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Explode each ``node`` into the single-wildcard variants of the bits outside its ``mask``.

    A variant is an extended mask and the node's masked ``value``. Unmasked bits are assigned to
    segments round-robin.
    """
    all_bits = F.array(*(F.shiftleft(F.lit(1).cast("long"), pos) for pos in range(64)))
    unmasked_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)

    def build_segment_mask(segment_idx: int) -> Column:
        bits = F.filter("open", lambda _, pos: pos % num_segments == segment_idx)
        return F.aggregate(bits, F.col("mask"), lambda acc, bit: acc.bitwiseOR(bit))

    masks = (
        fingerprints.withColumn("open", unmasked_bits)
        .withColumn("segments", F.array(*map(build_segment_mask, range(num_segments))))
        .select("node", "segments", F.posexplode_outer("open").alias("place", "bit"))
    )
    mask = F.col("segments")[F.col("place") % num_segments].bitwiseXOR(F.col("bit"))
    return masks.select(
        "node", mask.alias("mask"), mask.bitwiseAND(F.col("node")).alias("value")
    )


def _find_near_neighbours(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return all matching pairs as rows of a fingerprint ``node`` and its smaller ``neighbours``."""
    num_segments = max_distance // 2 + 1
    signature_columns = ["mask", "value"]
    node = F.col("node")
    # A bucket with this few unmasked bits is already small, and splitting would not extend its mask.
    is_small_bucket = (F.col("count") <= bucket_size) | (
        64 - F.bit_count("mask") < 2 * num_segments
    )

    def is_neighbour(other: Column) -> Column:
        return (other < node) & (F.bit_count(other.bitwiseXOR(node)) <= max_distance)

    neighbours = F.filter("bucket", is_neighbour)
    neighbour_dfs = []
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    while not neighbour_dfs or not pending.isEmpty():
        variants = _explode_wildcard_variants(pending, num_segments)
        shared_signatures = (
            variants.groupBy(*signature_columns).count().filter(F.col("count") > 1)
        )
        bucket_members = stored(
            join_aggregate(variants, shared_signatures, signature_columns), "variants"
        )
        probes = bucket_members.filter(is_small_bucket)
        index = probes.groupBy(*signature_columns).agg(
            F.collect_list("node").alias("bucket")
        )
        candidates = probes.join(index.hint("merge"), signature_columns)
        neighbour_dfs.append(candidates.select("node", neighbours.alias("neighbours")))
        pending = (
            bucket_members.filter(~is_small_bucket).select("node", "mask").distinct()
        )
    return reduce(DataFrame.unionByName, neighbour_dfs)


def _cluster_fingerprints(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_size: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint ``node`` and each fingerprint's connected component ``root``."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 15"
        )
    doc_fingerprints = docs.select(
        F.col(id_column).alias("id"),
        document_key(id_column, text_column).alias("doc"),
        fingerprint(text_column, shingle_words).alias("node"),
    )
    doc_fingerprints = stored(doc_fingerprints, "fingerprints")
    fingerprints = doc_fingerprints.groupBy("node").agg(
        F.min("id").alias("id"), F.min("doc").alias("doc")
    )
    # Each fingerprint explodes into 64 rows, which Spark cannot know when coalescing small partitions.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = fingerprints.select("node").repartition(num_partitions, F.xxhash64("node"))
    roots = find_connected_components(
        build_spanning_edges(_find_near_neighbours(nodes, max_distance, bucket_size))
    )
    clusters = fingerprints.join(roots.hint("merge"), "node", "left")
    return doc_fingerprints, clusters.withColumn("root", F.coalesce("root", "node"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. ``bucket_size`` limits how many fingerprints are
    compared pairwise; it does not affect the result.

    Null and empty texts have a fingerprint of zero and form one group. Long texts are not
    truncated. Duplicate rows are preserved. ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, bucket_size, id_column, text_column
    )
    component_ids = clusters.groupBy("root").agg(F.min("id").alias("component_id"))
    node_components = join_aggregate(
        clusters.select("node", "root"), component_ids, ["root"]
    )
    return doc_fingerprints.join(node_components.hint("merge"), "node").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken arbitrarily
    but deterministically.
    """
    _, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, bucket_size, id_column, text_column
    )
    key_column = unique_column_name(docs, "key")
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("doc").alias(key_column)).hint("merge")
    )
    keyed_docs = docs.withColumn(key_column, document_key(id_column, text_column))
    return (
        deduplicate_by_key(keyed_docs, key_column, text_column)
        .join(canonical_keys, key_column, "semi")
        .drop(key_column)
    )
