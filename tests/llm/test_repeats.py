"""Tests for suffix arrays, suffix trees and substring deduplication against naive references."""

from hashlib import sha256
from itertools import compress, groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from dockcast.llm import tables
from dockcast.llm.queries import repeated_bytes, repeated_words
from dockcast.llm.repeats.lyndon import build_suffix_array
from dockcast.llm.repeats.suffix_arrays import remove_repeated_bytes
from dockcast.llm.repeats.suffix_trees import build_subtree, remove_repeated_words
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_query_matches_sql,
    documents,
    build_edge_case_texts,
    prose,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
    split_words,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40).map(
    bytes
)


def remove_repeats_reference(
    sequences: list, width: int
) -> list[tuple[list, list[dict]]]:
    """Drop previously seen windows; return each sequence's retained items and removed spans."""
    seen, results = set(), []
    for sequence in sequences:
        keep_mask = [True] * len(sequence)
        for start in range(len(sequence) - width + 1):
            if (window := sequence[start : start + width]) in seen:
                keep_mask[start : start + width] = [False] * width
            seen.add(window)
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(keep_mask)), keep_mask.__getitem__)
            if not is_kept
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in removed_runs]
        results.append((list(compress(sequence, keep_mask)), spans))
    return results


def tangled_texts() -> list[str | None]:
    """Return edge cases, duplicates, texts sharing a footer and repeats near the minimum length."""
    footer = prose(30, 1)
    shared_text = prose(60, 2)
    edge_cases = build_edge_case_texts()
    return [
        *edge_cases,
        *(f"{prose(12, 100 + n)}\n{footer} {prose(n % 4, 200 + n)}" for n in range(40)),
        *[shared_text] * 5,
        *(f"<{shared_text[50 : 50 + length]}>" for length in (99, 100, 101)),
        *("\t".join(shared_text.split()[5 : 5 + length]) for length in (19, 20, 21)),
        f"{prose(25, 3)} and again {prose(25, 3)}",
        f"{edge_cases[-1][100_000:140_000]} {edge_cases[6]}",
        "b" * 101,
        "Two WORDS",
    ]


def random_texts() -> list[str]:
    rng = Random(7)
    return ["".join(rng.choices("ab é", k=rng.randrange(60))) for _ in range(60)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(small_alphabet_bytes, st.integers(1, 12)), max_size=6))
def test_suffix_array_sorts_all_suffixes(parts):
    text = b"".join(part * repeat_count for part, repeat_count in parts)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(small_alphabet_bytes, st.integers(1, 6), small_alphabet_bytes),
        min_size=1,
        max_size=6,
    )
)
@example([(b"ab", 2, b"a")] * 300)
def test_batched_texts_get_independent_suffix_arrays(parts):
    texts = [part * repeat_count + tail for part, repeat_count, tail in parts]
    expected = []
    offsets = []
    for text in texts:
        offsets.append(len(expected))
        expected += [
            offsets[-1] + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
    assert (
        build_suffix_array(
            np.frombuffer(b"".join(texts), np.uint8), offsets[1:]
        ).tolist()
        == expected
    )


def test_suffix_array_sorts_prose_with_long_repeats():
    text = (prose(900, 1) + prose(500, 2) + prose(700, 1)).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=5, max_size=5), min_size=2, max_size=25
    )
)
def test_lowest_common_ancestor_depth_equals_common_prefix_length(suffixes):
    tree = build_subtree(np.array(suffixes))

    def get_ancestors(node: int) -> set[int]:
        return {node} | (get_ancestors(tree.parent[node]) if node else set())

    leaf_ancestors = list(map(get_ancestors, tree.leaf_parent))
    for i, suffix in enumerate(suffixes):
        for j in range(i):
            lca_depth = max(
                tree.depth[node] for node in leaf_ancestors[i] & leaf_ancestors[j]
            )
            assert lca_depth == len(commonprefix([suffix, suffixes[j]]))


@pytest.mark.parametrize(
    ("make_texts", "width", "array_bytes"),
    [(tangled_texts, 100, 1 << 20), (tangled_texts, 100, 3000), (random_texts, 5, 200)],
)
def test_byte_deduplication_matches_reference_across_block_sizes(
    spark, make_texts, width, array_bytes
):
    texts = make_texts()
    rows = collect_sorted_dicts(
        remove_repeated_bytes(documents(spark, texts), width, array_bytes)
    )
    expected = remove_repeats_reference(
        [(text or "").encode() for text in texts], width
    )
    assert [(list(row["kept_bytes"]), row["spans"]) for row in rows] == expected
    for row, text in zip(rows, texts, strict=True):
        assert row["n_bytes"] == len(row["kept_bytes"]) + row["n_removed"]
        assert row["text"] == (text and row["kept_bytes"].decode(errors="replace"))


@pytest.mark.parametrize(
    ("make_texts", "width", "tree_size"),
    [(tangled_texts, 20, 10_000), (tangled_texts, 20, 15), (random_texts, 1, 10)],
)
def test_word_deduplication_matches_reference_across_tree_sizes(
    spark, make_texts, width, tree_size
):
    texts = make_texts()
    rows = collect_sorted_dicts(
        remove_repeated_words(documents(spark, texts), width, tree_size)
    )
    expected = remove_repeats_reference(
        [tuple(split_words(text)) for text in texts], width
    )
    assert [(split_words(row["text"]), row["spans"]) for row in rows] == expected
    for row, text in zip(rows, texts, strict=True):
        assert row["n_words"] == len(split_words(text))
        assert row["n_removed"] == row["n_words"] - len(split_words(row["text"]))
        assert row["n_removed"] or row["text"] == text


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark, remove):
    text, other_text = prose(40, 1), prose(40, 2)
    docs_df = documents(
        spark,
        [text, text, text, f"{text} {other_text}", other_text],
        [None, -5, -5, 7, None],
    )
    rows = collect_sorted_dicts(remove(with_conflicting_columns(docs_df)))
    assert [row["text"].strip() for row in rows] == [text, text, other_text, "", ""]
    assert get_unchanged_columns(rows) >= set(CONFLICTING_COLUMN_NAMES) - {
        "spans",
        "n_words",
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_repeated_bytes_match_reference_on_sample_data(spark, sample_data):
    docs = collect_sorted_dicts(tables.documents(spark, sample_data))
    ids = [doc["doc_id"] for doc in docs]
    texts = [doc["text"].encode() for doc in docs]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, text, (kept_bytes, spans) in zip(
            ids, texts, remove_repeats_reference(texts, 100), strict=True
        )
    ]
    assert_rows_equal(repeated_bytes(spark, sample_data), expected)


def test_repeated_words_match_sql_on_sample_data(spark, sample_data):
    assert_query_matches_sql(repeated_words, spark, sample_data)
