"""Test benchmark leak detection against a brute-force comparison of all windows and items."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from dockcast.llm import tables
from dockcast.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from dockcast.llm.hamming import HammingIndex, window_fingerprints
from dockcast.llm.queries import benchmark_leaks
from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    build_edge_case_texts,
    prose,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    prose(num_words, 500 + num_words) for num_words in (5, 14, 60, 61, 300)
]


def create_benchmark_df(spark, texts: list):
    return create_df(spark, list(enumerate(texts)), "item_id BIGINT, text STRING")


def compute_max_window_similarity(text: str | None, item: str) -> float:
    """Return the highest multiset Jaccard similarity of 5-grams over all item-sized windows."""
    text_words, item_words = (re.findall(r"\w+", s.lower()) for s in (text or "", item))
    scores = [0.0]
    for start in range(len(text_words) - len(item_words) + 1):
        pair = text_words[start : start + len(item_words)], item_words
        window_shingles, item_shingles = (
            Counter(tuple(w[n : n + 5]) for n in range(len(w) - 4)) for w in pair
        )
        scores.append(
            (window_shingles & item_shingles).total()
            / (window_shingles | item_shingles).total()
        )
    return max(scores)


def replace_words_at(item: str, *positions: int) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(item.split())
    )


def test_window_fingerprints_match_bitwise_majority():
    shingles = np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64)
    prefix_sums = np.cumsum(
        np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64), axis=0
    )
    prefix_sums = np.vstack((np.zeros(64), prefix_sums))
    sizes = [1, 2, 3, 10, 11, 16, 63, 64, 700, 8999, 9000, 9001]
    for size, fingerprints in zip(
        sizes, window_fingerprints(shingles, sizes), strict=True
    ):
        expected = np.packbits(
            2 * (prefix_sums[size:] - prefix_sums[:-size]) > size
        ).view(np.uint64)
        assert np.array_equal(fingerprints, expected)
        assert np.array_equal(window_fingerprints(shingles, [size])[0], expected)


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 30, np.uint64)
    noise = np.packbits(rng.random((9000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    probes = rng.choice(fingerprints, 9000) ^ noise
    expected = np.argwhere(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    ).tolist()
    assert HammingIndex(fingerprints, radius).near(probes) == set(map(tuple, expected))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1500])
def test_find_leaks_matches_brute_force_with_one_or_multiple_shards(spark, shard_bytes):
    passages = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[2].upper().replace(" ", "”,\n“"),
        replace_words_at(BENCHMARK_ITEMS[2], 30),
        replace_words_at(BENCHMARK_ITEMS[3], 10, 25, 40),
        replace_words_at(BENCHMARK_ITEMS[4], 100, 200),
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]}",
        "nothing",
    ]
    texts = [
        f"{prose(20, n)} {passage}. {prose(9, n)}" for n, passage in enumerate(passages)
    ]
    texts += [
        *build_edge_case_texts()[:-1],
        BENCHMARK_ITEMS[1],
        *BENCHMARK_ITEMS[1].rsplit(" ", 1),
    ]
    benchmark_df = create_benchmark_df(spark, [*BENCHMARK_ITEMS, None, "", "two words"])
    docs_df = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    leaks_df = find_leaks(
        docs_df,
        benchmark_df.union(benchmark_df),
        LeakSearchConfig(shard_bytes=shard_bytes),
    )
    for row in collect_sorted_dicts(leaks_df):
        scores = enumerate(
            compute_max_window_similarity(row["text"], item) for item in BENCHMARK_ITEMS
        )
        expected = [(item_id, score) for item_id, score in scores if score >= 0.8]
        assert [
            (leak["item_id"], leak["similarity"]) for leak in row["leaks"]
        ] == expected


def test_finds_all_single_word_edits_by_default_and_most_with_hamming_radius(spark):
    items = [prose(60, 700 + i) for i in range(200)]
    quotes = [*items, *(replace_words_at(item, 30) for item in items)]
    docs_df = documents(
        spark, [f"{prose(9, 1)} {quote} {prose(9, 2)}" for quote in quotes]
    )
    benchmark_df = create_benchmark_df(spark, items)
    assert all(
        row["leaks"] for row in collect_sorted_dicts(find_leaks(docs_df, benchmark_df))
    )
    has_leaks = [
        bool(row["leaks"])
        for row in collect_sorted_dicts(
            find_leaks(docs_df, benchmark_df, LeakSearchConfig(radius=11))
        )
    ]
    assert all(has_leaks[:200]) and sum(has_leaks[200:]) > 160


def test_finds_all_edited_items_at_exact_similarity_threshold(spark):
    items = [prose(49, 900 + i) for i in range(200)]
    docs_df = documents(spark, [replace_words_at(item, 24) for item in items])
    leaks = [
        row["leaks"]
        for row in collect_sorted_dicts(
            find_leaks(docs_df, create_benchmark_df(spark, items))
        )
    ]
    expected_match = {"similarity": 0.8, "first_word": 0, "n_words": 49}
    assert leaks == [[{"item_id": item_id, **expected_match}] for item_id in range(200)]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1])
def test_finds_items_with_repeated_and_shared_shingles_at_any_threshold(
    spark, threshold
):
    rng = Random(1)
    items = [" ".join(rng.choices("aab", k=num_words)) for num_words in range(5, 50, 4)]
    texts = [
        replace_words_at(f"{a} {b}", rng.randrange(60))
        for a in items
        for b in items[::4]
    ]
    config = LeakSearchConfig(min_similarity=threshold)
    for row in collect_sorted_dicts(
        find_leaks(documents(spark, texts), create_benchmark_df(spark, items), config)
    ):
        scores = enumerate(
            compute_max_window_similarity(row["text"], item) for item in items
        )
        expected = [(item_id, score) for item_id, score in scores if score >= threshold]
        assert [
            (leak["item_id"], leak["similarity"]) for leak in row["leaks"]
        ] == expected


def test_locates_leak_at_end_of_very_long_text(spark):
    docs_df = documents(spark, [f"{prose(200_000, 1)} {BENCHMARK_ITEMS[1]}"])
    benchmark_df = create_benchmark_df(
        spark, [BENCHMARK_ITEMS[1], *(prose(20 + n, 600 + n) for n in range(40))]
    )
    (row,) = collect_sorted_dicts(find_leaks(docs_df, benchmark_df))
    assert row["leaks"] == [
        {"item_id": 0, "similarity": 1, "first_word": 200_000, "n_words": 14}
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    def normalize_text(row: dict) -> str:
        return " ".join(["", *re.findall(r"\w+", row["text"].casefold()), ""])

    items = list(
        map(
            normalize_text,
            collect_sorted_dicts(tables.read_benchmark(spark, sample_data)),
        )
    )
    texts = map(
        normalize_text, collect_sorted_dicts(tables.documents(spark, sample_data))
    )
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    assert [
        row["contaminated"]
        for row in collect_sorted_dicts(benchmark_leaks(spark, sample_data))
    ] == expected


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    texts = [BENCHMARK_ITEMS[1], BENCHMARK_ITEMS[1], "clean", "clean", None]
    ids = [1, None, 2, 2, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    clean_rows = collect_sorted_dicts(
        drop_contaminated(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert [row["text"] for row in clean_rows] == ["clean", "clean", None]
    assert get_unchanged_columns(clean_rows) == set(CONFLICTING_COLUMN_NAMES)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        find_leaks(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
