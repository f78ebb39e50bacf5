"""Tests for each stage of the corpus pipeline. The card number is a dummy value."""

import pytest

import corpus_pipeline
from dockcast.llm.frames import stored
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

ITEM, CARD = prose(30, 100), "4111111111111111"
TEXTS = [
    "too short",
    prose(200, 1),
    prose(200, 1).upper(),
    f"{prose(90, 2)} {ITEM}",
    f"{prose(90, 3)} {CARD}",
    *(prose(100, seed) for seed in range(10, 30)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_df(spark, [(0, ITEM)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = documents(spark, TEXTS)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, folder), name)
        stage_outputs.append(collect_sorted_dicts(docs_df))
    dropped_ids = [
        set(range(len(TEXTS))) - {row["doc_id"] for row in rows}
        for rows in stage_outputs
    ]
    assert (
        dropped_ids[:4] == [{0}, {0, 2}, {0, 2, 3}, {0, 2, 3}]
        and dropped_ids[4] >= dropped_ids[3]
    )
    assert [row["doc_id"] for row in stage_outputs[3] if row["text"] not in TEXTS] == [
        4
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and CARD not in row["text"]
        for row in stage_outputs[4]
    )
    words_before_mix, words_after_mix = (
        sum(len(row["text"].split()) for row in rows) for rows in stage_outputs[3:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, rel=0.05)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        docs_df.collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = build_edge_case_texts()
    docs_df = documents(
        spark, [*texts, *texts[-1:] * 2], [*range(len(texts)), None, None]
    )
    docs_df = with_conflicting_columns(docs_df)
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes + [("copy", "int")] * (name == "mixing")
    rows = collect_sorted_dicts(result_df)
    assert texts[-1] in {row["text"] for row in rows}
    assert get_unchanged_columns(rows) == set(CONFLICTING_COLUMN_NAMES)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
