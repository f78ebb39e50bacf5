"""Test sink and storage output, idempotent retries and recovery from partial writes."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dockcast.session import configured
from dockcast.sinks.console import print_batch
from dockcast.sinks.documents import FolderCollection, make_document_sink
from dockcast.sinks.exports import export_table
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.sinks.result_log import ResultLog, get_latest_versions
from dockcast.storage import scratch
from dockcast.storage.files import Folder
from dockcast.streaming.bike_totals import TOTALS_SCHEMA
from tests.builders import parse_timestamp, create_df
from tests.comparison import assert_rows_equal
from tests.streams import list_data_files

SCHEMA = "id INT, value STRING"


def create_batch_df(spark, *rows):
    return create_df(spark, list(rows), SCHEMA)


def create_failing_df(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    value = F.when(F.col("id") < 3, "new").otherwise(
        F.raise_error("lost").cast("string")
    )
    return spark.range(4).select(F.col("id").cast("int"), value.alias("value"))


@pytest.fixture
def table(spark, output) -> KeyedTable:
    return KeyedTable(output, SCHEMA, ["id"], "parity", F.col("id") % 2)


def test_console_prints_all_rows_without_truncation(spark, capsys):
    print_batch(
        create_batch_df(spark, *((n, "x" * 50) for n in range(30, 0, -1)), (31, None)),
        "b1",
    )
    lines = capsys.readouterr().out.splitlines()
    body = [f"{n} | {'x' * 50}" for n in range(1, 31)]
    assert lines == ["--- batch b1 ---", "id | value", *body, "31 | null", ""]


def test_json_lines_nest_the_window_and_omit_nulls(spark, output):
    total = (
        {"start": parse_timestamp("10:00"), "end": parse_timestamp("10:10")},
        "2024-01-01",
        None,
    )
    ResultLog(output, TOTALS_SCHEMA).append(
        create_df(spark, [total], TOTALS_SCHEMA), "b1"
    )
    text = "".join(Path(output, name).read_text() for name in list_data_files(output))
    window = {"start": "2024-01-01T10:00:00.000Z", "end": "2024-01-01T10:10:00.000Z"}
    assert json.loads(text) == {"window": window, "date": "2024-01-01"}


def test_log_retains_all_versions_and_appends_idempotently(spark, output):
    log = ResultLog(output, SCHEMA)
    assert_rows_equal(log.last_batch(spark), [])
    log.append(create_batch_df(spark, (1, "a"), (2, "a")), "b1")
    for _ in range(2):
        log.append(create_batch_df(spark, (2, None)), "b2")
    assert_rows_equal(
        log.read(spark), [(1, "a", "b1"), (2, "a", "b1"), (2, None, "b2")]
    )
    assert_rows_equal(
        get_latest_versions(log.read(spark), ["id"]), [(1, "a"), (2, None)]
    )
    assert_rows_equal(log.last_batch(spark), [(2, None)])


def test_failed_batch_commits_no_rows_and_can_be_retried(spark, output):
    log = ResultLog(output, SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        log.append(create_failing_df(spark), "b1")
    assert_rows_equal(log.read(spark), [])
    log.append(create_batch_df(spark, (1, "a")), "b1")
    assert_rows_equal(log.read(spark), [(1, "a", "b1")])


def test_partial_batch_is_rewritten_on_retry(spark, output):
    log = ResultLog(output, SCHEMA)
    batch_df = create_batch_df(spark, (1, "a"), (2, "b")).repartition(2)
    log.append(batch_df, "b1")
    Path(output, max(list_data_files(output))).unlink()
    log.append(batch_df, "b1")
    assert_rows_equal(log.read(spark), [(1, "a", "b1"), (2, "b", "b1")])


def test_documents_are_added_per_batch_under_stable_ids(spark, output):
    collection = FolderCollection(output, "database", "collection")
    for batch_id in ("b1", "b2", "b2"):
        make_document_sink(collection, ["id"])(
            create_batch_df(spark, (1, batch_id), (2, batch_id)), batch_id
        )
    documents_df = collection.read(spark, f"_id STRING, {SCHEMA}")
    assert documents_df.count() == documents_df.select("_id").distinct().count() == 4
    assert_rows_equal(collection.last_batch(spark, SCHEMA), [(1, "b2"), (2, "b2")])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.upsert(create_batch_df(spark, (1, "a"), (2, "a"), (3, "a")), "b1")
    initial_folders = table.current(spark).folders
    table.upsert(create_batch_df(spark, (3, None), (5, "b")), "b2")
    assert_rows_equal(table.read(spark), [(1, "a"), (2, "a"), (3, None), (5, "b")])
    assert table.current(spark).folders["0"] == initial_folders["0"]
    assert table.superseded(spark) == [
        Folder(spark, table.path).join(initial_folders["1"])
    ]


def test_batch_replay_is_idempotent_even_after_later_batches(spark, table):
    table.upsert(create_batch_df(spark, (1, "old")), "b1")
    table.upsert(create_batch_df(spark, (1, "new")), "b2")
    initial_files = list_data_files(table.path)
    table.upsert(create_batch_df(spark, (1, "new")), "b2")
    table.upsert(create_batch_df(spark, (1, "old")), "b1")
    assert list_data_files(table.path) == initial_files
    assert_rows_equal(table.read(spark), [(1, "new")])


def test_batches_of_an_older_run_still_apply_after_a_newer_run(spark, table):
    for key, batch_id in enumerate(["runA-0", "runB-0", "runA-1", "runB-0", "runA-0"]):
        table.amend(create_batch_df(spark, (key, batch_id)), batch_id)
    assert_rows_equal(table.read(spark), [(0, "runA-0"), (1, "runB-0"), (2, "runA-1")])


def test_changes_are_merged_on_read_until_compaction(spark, table):
    writer = replace(table, max_changes=2)
    tombstone_df = create_batch_df(spark, (2, None)).withColumn("removed", F.lit(True))
    steps = [
        (
            create_batch_df(spark, (1, "a"), (2, "a"), (3, "a")),
            0,
            [(1, "a"), (2, "a"), (3, "a")],
        ),
        (create_batch_df(spark, (1, "b"), (2, "b")), 1, [(1, "b"), (2, "b"), (3, "a")]),
        (tombstone_df, 2, [(1, "b"), (3, "a")]),
        (create_batch_df(spark, (1, "c")), 0, [(1, "c"), (3, "a")]),
    ]
    for batch_index, (changes_df, pending_count, expected) in enumerate(steps):
        writer.amend(changes_df, f"b{batch_index}")
        assert len(table.current(spark).changes) == pending_count
        assert_rows_equal(table.read(spark), expected)
        assert_rows_equal(
            table.read(spark, ["1"]), [row for row in expected if row[0] % 2]
        )
    assert len(table.superseded(spark)) == 5


def test_replace_drops_empty_partitions(spark, table):
    table.replace(create_batch_df(spark, (1, "a"), (2, "a")), "b1")
    table.replace(create_batch_df(spark, (4, "b")), "b2")
    assert_rows_equal(table.read(spark), [(4, "b")])


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_export_round_trip_preserves_values(spark, output, file_format):
    texts = ["", None, " padded ", 'a, "b"', "two\nlines", "back\\slash", "é"]
    rows = [
        (text, parse_timestamp("2024-03-10 02:30:00.000001"), date(2024, 3, 10), 0.1)
        for text in texts
    ]
    source_df = create_df(
        spark, rows, "text STRING, time TIMESTAMP, day DATE, share DOUBLE"
    )
    assert_rows_equal(export_table(source_df, output, file_format=file_format), rows)


def test_export_is_overwritten_only_by_successful_rerun(spark, output):
    export_table(
        create_batch_df(spark, (1, "first"), (2, "first")), output, partition_by="id"
    )
    export_table(create_batch_df(spark, (1, "second")), output, partition_by="id")
    with pytest.raises(PySparkException, match="lost"):
        export_table(create_failing_df(spark), output)
    assert_rows_equal(spark.read.parquet(f"{output}/current"), [("second", 1)])


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch.resolve_work_folder(spark, "job") for _ in range(2))
    assert first != second and Path(first).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_session_config_is_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "17", "dockcast.test": "on"}
    initial_conf = {name: spark.conf.get(name, None) for name in overrides}
    with pytest.raises(KeyError), configured(spark, overrides):
        raise KeyError
    assert {name: spark.conf.get(name, None) for name in overrides} == initial_conf
