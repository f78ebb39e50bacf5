"""Start and monitor streaming queries."""

import posixpath
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockcast.functions.times import to_interval_string
from dockcast.operators.messages import Feed, decode
from dockcast.schemas import struct_of
from dockcast.session import configured
from dockcast.sinks import Sink
from dockcast.sources.topics import Topic
from dockcast.storage.files import Folder, generate_unique_name
from dockcast.storage.frames import cached

# For state that grows with the number of stations or timestamps: store on disk, checkpoint changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Do not run an empty batch just because the watermark advanced; the next batch catches up.
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Spark disables adaptive query execution (AQE) for stateful queries. The stateful operators have
# already run when the sink is called, so AQE can be re-enabled for the sink's joins and writes.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

# Held while a job's settings are applied to the session, so that no other job inherits them.
_QUERY_START_LOCK = threading.Lock()

_RUN_NAME_FILE = "run-name"
_PLANNED_STOP_MESSAGE = "stopped on purpose, to be restarted"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    ``progress`` is the checkpoint directory for offsets and state; a job restarted with the same
    directory resumes where it stopped. A ``continuous`` job runs indefinitely and triggers a batch
    at most once per ``interval``. Otherwise the job stops after processing the backlog.
    ``settings`` are Spark settings for this job only, and override the job's defaults.
    """

    progress: str
    continuous: bool = False
    interval: timedelta = timedelta(0)
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def inside(cls, folder: str, **options) -> "Run":
        """Create a run that checkpoints inside the job's working ``folder``, next to its output."""
        return cls(posixpath.join(folder, "progress"), **options)

    def part(self, name: str) -> "Run":
        """Return a copy of this run for a sub-job, with its own checkpoint subdirectory."""
        return replace(self, progress=posixpath.join(self.progress, name))


def has_state(spark: SparkSession, run: Run) -> bool:
    """Return whether ``run`` has committed a batch, as :func:`read_state` requires."""
    return Folder(spark, run.progress).find_last("commits/[0-9]*") is not None


def read_state(spark: SparkSession, run: Run, operator_id: int) -> DataFrame:
    """Read the aggregation state of a stopped ``run``: key columns, then value columns.

    Stateful operators are numbered from 0, starting at the sink. Executors read the state store
    in place and do not modify it.
    """
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(run.progress)
    )

    def rename_fields_by_position(column: str) -> Column:
        """Make field names unique; Spark names every sum ``sum``, which would be ambiguous."""
        fields = enumerate(state_df.schema[column].dataType)
        return F.col(column).cast(
            struct_of(**{f"{column}_{i}": f.dataType for i, f in fields})
        )

    return state_df.select(
        rename_fields_by_position("key"), rename_fields_by_position("value")
    ).select("key.*", "value.*")


def consume(spark: SparkSession, topic: Topic, feed: Feed, run: Run) -> DataFrame:
    """Read the topic as a stream and decode its messages with the feed's schema."""
    return decode(topic.subscribe(spark, run.progress), feed)


def start(
    stream_df: DataFrame,
    sink: Sink,
    mode: str,
    run: Run,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that writes each non-empty batch of ``stream_df`` to ``sink``."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            # Unlike isEmpty(), count() evaluates every partition, so each one commits its state.
            if batch_df.count():
                with configured(batch_df.sparkSession, _AQE_SETTINGS):
                    sink(batch_df, batch_label)

    return _start_with_batch_labels(stream_df, write_batch, mode, run, settings)


def start_single_pass(
    stream_df: DataFrame,
    sink: Sink,
    run: Run,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but for a stateless stream and a sink that reads each batch once.

    Nothing is cached, so a batch may exceed the cluster's disk capacity.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not batch_df.isEmpty():
            sink(batch_df, batch_label)

    return _start_with_batch_labels(stream_df, write_batch, "append", run, settings)


def _start_with_batch_labels(
    stream_df: DataFrame,
    sink: Sink,
    mode: str,
    run: Run,
    settings: Mapping[str, str] | None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    run_name = _get_or_create_run_name(spark, run)

    def write_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, f"{run_name}-{batch_id:010d}")

    return launch_query(
        spark,
        stream_df.writeStream.outputMode(mode).foreachBatch(write_labelled_batch),
        run,
        settings,
    )


def launch_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    run: Run,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start ``writer`` as configured by ``run``. Settings persist on the query, not the session."""
    if run.continuous:
        writer = writer.trigger(processingTime=to_interval_string(run.interval))
    else:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, configured(spark, {**(settings or {}), **run.settings}):
        return writer.option("checkpointLocation", run.progress).start()


def _get_or_create_run_name(spark: SparkSession, run: Run) -> str:
    """Return the job's batch label prefix, generated when its checkpoint directory is first used.

    Batch IDs restart from zero with a new checkpoint directory. The prefix prevents sinks from
    treating those batches as already written.
    """
    checkpoint_dir = Folder(spark, run.progress)
    if not checkpoint_dir.exists(_RUN_NAME_FILE):
        checkpoint_dir.write_text(_RUN_NAME_FILE, generate_unique_name())
    return checkpoint_dir.read_text(_RUN_NAME_FILE)


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries and stop them on exit, even if a lazy iterable fails to start one."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    with running(queries) as active:
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]


def simulate_crash_before_commit(
    start_job: Callable[[Sink], StreamingQuery], sink: Sink
) -> None:
    """Run a job until ``sink`` has written one batch, then fail it before the checkpoint commit.

    This is the worst-case failure point, so restarting the job afterwards tests recovery.
    """

    def write_and_fail(batch_df: DataFrame, batch_label: str) -> None:
        sink(batch_df, batch_label)
        raise InterruptedError(_PLANNED_STOP_MESSAGE)

    try:
        start_job(write_and_fail).awaitTermination()
    except StreamingQueryException as error:
        if _PLANNED_STOP_MESSAGE not in str(error):
            raise


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Block until each continuous query, in order, has processed all available input."""
    for query in queries:
        query.processAllAvailable()
