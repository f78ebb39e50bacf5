"""Tests for Kafka and MongoDB connector calls, using stub data sources.

No broker or database is required. All addresses and credentials are fake.
"""

import json
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from dockcast.sinks.documents import (
    MongoCollection,
    make_document_sink,
    open_collection,
)
from dockcast.sources.topics import KafkaTopic
from dockcast.streaming.runner import start
from tests.builders import parse_timestamp, create_df
from tests.comparison import collect_sorted_rows
from tests.streams import RecordingSink

MONGODB_URI = "mongodb://someone:not-a-secret@documents.invalid"


def register_stub_data_source(spark, format_name: str, calls_dir: Path) -> None:
    """Register a stub that returns its options as two Kafka records and logs writes to files."""

    def build_records(options: dict) -> list[tuple]:
        timestamp = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
        return [
            (json.dumps(options).encode(), partition, 7, timestamp)
            for partition in (0, 1)
        ]

    class OptionsMixin:
        def __init__(self, options):
            self.options = dict(options)

    class StubReader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(build_records(self.options))

    class StubStreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"done": False}

        def read(self, start):
            return iter([] if start["done"] else build_records(self.options)), {
                "done": True
            }

        def readBetweenOffsets(self, start, end):
            return iter(build_records(self.options))

    class StubWriter(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            for row in rows:
                call = {"options": self.options, "row": row.asDict()}
                (calls_dir / uuid4().hex).write_text(
                    json.dumps(call, default=lambda b: b.decode())
                )
            return WriterCommitMessage()

    class StubDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return StubReader(self.options)

        def simpleStreamReader(self, schema):
            return StubStreamReader(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return StubWriter(self.options)

    calls_dir.mkdir()
    spark.dataSource.register(StubDataSource)


def read_recorded_calls(calls_dir: Path) -> list[dict]:
    return [json.loads(path.read_text()) for path in calls_dir.iterdir()]


@pytest.fixture
def topic(spark, tmp_path, monkeypatch) -> KafkaTopic:
    # Spark reserves the "kafka" format name even when the connector is not installed.
    monkeypatch.setattr("dockcast.sources.topics.KAFKA_FORMAT", "kafka_stub")
    register_stub_data_source(spark, "kafka_stub", tmp_path / "calls")
    return KafkaTopic(
        "broker.invalid:9092", "bikes", "latest", {"kafka.client.id": "tests"}
    )


KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.client.id": "tests",
}


def test_kafka_read_returns_topic_records_with_unique_ids(spark, topic):
    first, second = collect_sorted_rows(topic.read(spark))
    assert first[0] != second[0] and first[1] == parse_timestamp("10:00")
    assert json.loads(first[2]) == KAFKA_OPTIONS | {"subscribe": "bikes"}


def test_kafka_subscription_uses_configured_starting_offsets(spark, topic, run):
    sink = RecordingSink()
    start(topic.subscribe(spark, run.progress), sink, "append", run).awaitTermination()
    options = json.loads(sink.take()[0][2])
    assert options == KAFKA_OPTIONS | {
        "subscribe": "bikes",
        "startingoffsets": "latest",
    }


def test_kafka_messages_are_published_without_a_key(spark, topic, tmp_path):
    topic.write(create_df(spark, [(1, '{"é": null}')], "key INT, value STRING"), "b1")
    expected = {
        "options": KAFKA_OPTIONS | {"topic": "bikes"},
        "row": {"value": '{"é": null}'},
    }
    assert read_recorded_calls(tmp_path / "calls") == [expected]


def test_mongodb_upsert_ids_are_stable_across_retries(spark, tmp_path):
    register_stub_data_source(spark, "mongodb", tmp_path / "calls")
    sink = make_document_sink(open_collection(MONGODB_URI, "city", "totals"), ["id"])
    for batch_id in ("b1", "b1", "b2"):
        sink(create_df(spark, [(1, 5)], "id INT, total INT"), batch_id)

    calls = read_recorded_calls(tmp_path / "calls")
    assert len({call["row"].pop("_id") for call in calls}) == 2
    assert {"id": 1, "total": 5, "batch": "b2"} in [call["row"] for call in calls]
    assert calls[0]["options"] == {
        "connection.uri": MONGODB_URI,
        "database": "city",
        "collection": "totals",
        "operationtype": "replace",
        "upsertdocument": "true",
        "idfieldlist": "_id",
    }


def test_repr_does_not_leak_credentials():
    assert "not-a-secret" not in repr(MongoCollection(MONGODB_URI, "city", "totals"))
    assert "not-a-secret" not in repr(
        KafkaTopic("b", "t", options={"password": "not-a-secret"})
    )
