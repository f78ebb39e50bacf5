"""Tests for source targets against a reference redistribution, and for Pareto sampling."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from dockcast.llm import frames, mixing
from dockcast.llm.mixing import MixConfig, mix_sources, plan_mix
from dockcast.llm.queries import source_mix
from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    build_edge_case_texts,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def group_by_source(plan: list[dict]) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for row in plan:
        groups[row["source"]].append(row)
    return groups


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in sources_over_cap}


def assert_meets_targets(plan: list[dict], tolerance: float) -> None:
    groups = group_by_source(plan)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in groups.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        assert sum(row["taken"] for row in groups[source]) == pytest.approx(
            target, rel=tolerance
        )
        for row in groups[source]:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with one hot source and names whose code point order is not alphabetical."""
    rng = Random(3)
    sources = rng.choices(
        ["Z", "a", "", "é", "😀", "～", None], [1, 9, 1, 2, 3, 4, 5], k=3000
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 12) ** 2, source)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def plan(corpus) -> list[dict]:
    return collect_sorted_dicts(plan_mix(corpus))


def test_sources_meet_redistributed_targets_within_tolerance(plan):
    assert len(plan) == 3000
    assert_meets_targets(plan, 0.01)


def test_small_sources_meet_targets_within_tolerance_on_sample_data(spark, sample_data):
    assert_meets_targets(collect_sorted_dicts(source_mix(spark, sample_data)), 0.03)


def test_sample_size_matches_sum_of_inclusion_probabilities(plan):
    for rows in group_by_source(plan).values():
        full_epochs = rows[0]["target"] // rows[0]["source_size"]
        sample_size = sum(row["copies"] > full_epochs for row in rows)
        assert sample_size == round(sum(row["probability"] for row in rows))
        assert all(
            row["copies"] > full_epochs for row in rows if row["probability"] == 1
        )


def test_plan_is_independent_of_partitioning_and_uses_no_python_udfs(
    corpus, plan, monkeypatch, capsys
):
    def explain_and_store(df, name, original_stored=frames.stored):
        df.explain()
        return original_stored(df, name)

    for module in (frames, mixing):
        monkeypatch.setattr(module, "stored", explain_and_store)
    rerun_df = plan_mix(corpus.repartition(7))
    rerun_df.explain()
    physical_plans = capsys.readouterr().out
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", physical_plans
    )
    assert collect_sorted_dicts(rerun_df) == plan


def test_documents_are_sampled_in_proportion_to_priority(spark):
    rows = [
        (doc_id, "w", "web" if doc_id < 4000 else "other", 1 + doc_id % 2 * 3)
        for doc_id in range(5000)
    ]
    docs_df = create_df(spark, rows, f"{SCHEMA}, worth INT")
    plan = collect_sorted_dicts(
        plan_mix(docs_df, MixConfig({"web": 1}, total=0.4, priority="worth"))
    )
    sampled_counts = Counter(
        (row["source"], row["doc_id"] % 2) for row in plan if row["copies"]
    )
    assert sampled_counts.total() == 2000
    assert sampled_counts == pytest.approx({("web", 0): 400, ("web", 1): 1600}, abs=50)


def test_mix_matches_plan_for_edge_case_rows(spark):
    texts = [*build_edge_case_texts(), "twice over", "twice over", "no id"]
    ids = [*range(len(texts) - 3), 50, 50, None]
    docs_df = documents(spark, texts, ids)
    docs_df = with_conflicting_columns(docs_df.union(docs_df))
    plan = collect_sorted_dicts(plan_mix(docs_df))
    mixed_rows = collect_sorted_dicts(mix_sources(docs_df))
    assert [row["size"] for row in plan] == [len(split_words(text)) for text in texts]
    expected = {
        (row["doc_id"], row["source"], n + 1)
        for row in plan
        for n in range(row["copies"])
    }
    assert {
        (row["doc_id"], row["source"], row["copy"]) for row in mixed_rows
    } == expected
    assert len(mixed_rows) == len(expected) and get_unchanged_columns(
        mixed_rows
    ) == set(CONFLICTING_COLUMN_NAMES)


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, [])).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})
