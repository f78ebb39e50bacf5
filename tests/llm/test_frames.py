"""Tests for the DataFrame and array utilities shared by the operators."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dockcast.llm.arrays import (
    slice_by_size,
    hash_spans,
    rebatch_by_group,
    hash_windows,
)
from dockcast.llm.components import find_connected_components
from dockcast.llm.frames import (
    document_key,
    exact_quantiles,
    deduplicate_by_key,
    with_running_totals,
    stored,
    join_aggregate,
)
from dockcast.session import configured
from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents


def test_stored_writes_to_session_checkpoint_dir(spark):
    (path,) = stored(spark.range(0, 3, numPartitions=1), "numbers").inputFiles()
    assert Path(path.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(300).withColumn("group", F.col("id") < 280)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(
            df, ["group"], [F.col("id")], {"total": F.col("id")}
        )
    expected = [*accumulate(range(280)), *accumulate(range(280, 300))]
    assert_rows_equal(totals_df.select("id", "total"), list(enumerate(expected)))


def test_quantiles_are_exact_across_range_partitions_and_ties(spark):
    groups = {
        0: np.random.default_rng(3).integers(0, 200, 500).tolist(),
        1: [7],
        2: [1, 4],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_df(spark, rows, "part INT, value INT")
    probabilities = [0, 0.005, 0.5, 0.995, 1]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(exact_quantiles(df, "part", "value", probabilities).collect())
    for group, values in groups.items():
        np.testing.assert_allclose(
            actual[group], np.quantile(values, probabilities), 1e-12
        )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = spark.range(0, 90_000, numPartitions=6).withColumn("key", skewed_key)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(-1, leaf) for leaf in range(-40, -1)]
    components_df = find_connected_components(
        create_df(spark, edges, "node BIGINT, root BIGINT")
    )
    assert_rows_equal(
        components_df,
        [(node, 0 if node > 0 else -40) for node in range(-39, 60) if node],
    )


def test_slices_respect_size_limit_unless_single_element_exceeds_it():
    slices = slice_by_size(np.array([2, 2, 9, 0, 1, 4]), 4)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_rebatching_never_splits_a_group():
    input_batch = pa.record_batch({"key": [1, 1, 2, 3, 3, 3, 3, 4], "data": [b"x"] * 8})
    batches = rebatch_by_group(
        [input_batch[:4], input_batch[4:4], input_batch[4:6], input_batch[6:]],
        "key",
        "data",
        3,
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 1, 2],
        [3, 3, 3, 3],
        [4],
    ]


def test_hashes_are_equal_iff_content_is_equal():
    data = np.random.default_rng(2).integers(0, 2, 3000, np.uint8)
    for width in (1, 7, 8, 9, 20):
        starts = np.arange(len(data) - width + 1)
        windows = [data[start : start + width].tobytes() for start in starts]
        for hashes in (
            hash_windows(data, width),
            hash_spans(data, starts, starts + width),
        ):
            pairs = set(zip(windows, hashes.tolist(), strict=True))
            assert len(pairs) == len(set(windows)) == len(set(hashes.tolist()))


def test_deduplicate_then_join_shuffles_texts_once(spark):
    docs_df = stored(
        documents(spark, ["a", "a", "b", None], [1, 1, 2, None]), "documents"
    )
    keyed_df = docs_df.withColumn("key", document_key("doc_id", "text"))
    keys_df = stored(keyed_df.select("key").distinct(), "keys")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = deduplicate_by_key(keyed_df, "key", "text").join(keys_df, "key")
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )
        assert joined_df.count() == 3
