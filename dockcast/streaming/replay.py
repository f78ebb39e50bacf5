"""Replay captured topics week by week to observe how a job handles messages arriving over time."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.times import utc_week
from dockcast.sources.topics import FolderTopic, Topic
from dockcast.storage.files import Folder, generate_unique_name
from dockcast.streaming.runner import Run, running, start_single_pass


class WeeklyReplay:
    """Replays the records of ``sources``, unchanged, to ``topic`` by their UTC week of arrival.

    Records are partitioned by week in one pass without a shuffle; publishing a week only renames
    its directory. Reusing the same ``folder`` resumes the replay and picks up any records added to
    the sources since the last run.
    """

    def __init__(self, spark: SparkSession, folder: str, *sources: Topic):
        self._folder = Folder(spark, folder)
        run = Run.inside(folder)
        streams = (source.subscribe(spark, run.progress) for source in sources)
        start_single_pass(
            reduce(DataFrame.union, streams), self._split, run
        ).awaitTermination()
        self.topic = FolderTopic(self._folder.join("topic")).create(spark)

    def _split(self, batch_df: DataFrame, batch_label: str) -> None:
        writer = batch_df.withColumn("week", utc_week("received_at")).write.partitionBy(
            "week"
        )
        self._folder.publish_once(f"waiting/{batch_label}", writer.parquet)

    def waiting(self) -> list[str]:
        """Return the start dates (Mondays) of the pending weeks, oldest first."""
        return sorted(
            {path.rpartition("=")[2] for path in self._folder.find("waiting/*/week=*")}
        )

    def deliver(self, weeks: Iterable[str]) -> None:
        """Publish the pending records of the given weeks to the topic."""
        for week in weeks:
            for path in self._folder.find(f"waiting/*/week={week}"):
                self._folder.move(path, f"topic/{week}-{generate_unique_name()}")

    def play(self, query: StreamingQuery, weeks: Iterable[str]) -> None:
        """Replay each week as one batch to a continuous query on ``topic``, then stop the query."""
        with running([query]):
            query.processAllAvailable()
            for week in weeks:
                self.deliver([week])
                query.processAllAvailable()
