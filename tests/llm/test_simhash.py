"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from dockcast.llm import tables
from dockcast.llm.frames import stored
from dockcast.llm.queries import simhash_groups
from dockcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    build_edge_case_texts,
    prose,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
    split_words,
)
from tests.plan_checks import recorded_plans


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_brute_force(
    texts: dict[int, str | None], max_distance: int = 3
) -> list[tuple]:
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if (
            fingerprints[left_id] ^ fingerprints[right_id]
        ).bit_count() <= max_distance and right_id not in groups[left_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in texts
    ]


def build_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts by successive single-word edits and return them in random order."""
    rng = Random(5)
    words = prose(500, 5).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return rng.sample(texts, count)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 1024), (3, 3), (0, 1024), (4, 1024)]
)
def test_groups_match_brute_force_across_bucket_sizes(spark, distance, bucket_size):
    texts = [
        *build_edge_case_texts(),
        *build_near_duplicate_chain(60),
        *["The Same text", "the same TEXT"] * 20,
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), 3, distance, bucket_size
    )
    assert_rows_equal(groups_df, cluster_brute_force(dict(enumerate(texts)), distance))


def test_groups_match_brute_force_on_sample_data(spark, sample_data):
    texts = dict(
        collect_sorted_rows(
            tables.documents(spark, sample_data).select("doc_id", "text")
        )
    )
    assert_rows_equal(simhash_groups(spark, sample_data), cluster_brute_force(texts))


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (prose(80, seed) for seed in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, text_c]
    ids = [4, 4, None, 9, 4, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    groups_df = find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert_rows_equal(
        groups_df, [(4, 4), (4, 4), (None, 4), (9, 4), (4, 4), (None, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(4, text_a), (4, text_b), (None, text_c)],
    )
    assert deduplicated_df.columns == docs_df.columns and get_unchanged_columns(
        collect_sorted_dicts(deduplicated_df)
    ) == set(CONFLICTING_COLUMN_NAMES)


def test_deduplication_does_not_broadcast_small_inputs(spark):
    docs_df = stored(
        documents(spark, [prose(80, seed % 5) for seed in range(20)]), "documents"
    )
    with recorded_plans() as plans:
        deduplicated_rows = collect_sorted_dicts(drop_near_duplicates(docs_df))
    assert [row["doc_id"] for row in deduplicated_rows] == [0, 1, 2, 3, 4]
    assert not any("Broadcast" in plan for plan in plans)


def test_group_assignment_does_not_broadcast_small_inputs(spark):
    texts = [prose(80, seed % 5) for seed in range(20)]
    with recorded_plans() as plans:
        groups = find_near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(groups) == cluster_brute_force(dict(enumerate(texts)))
    assert not any("Broadcast" in plan for plan in plans)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
