"""Consumers of the station topic that maintain sliding-window bike totals."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.defaults import MUNICIPALITY, TOTALS_LATENESS
from dockcast.functions.measures import in_municipality
from dockcast.functions.times import utc_day, utc_week
from dockcast.operators.messages import STATION_FEED
from dockcast.operators.updates import UPDATE_KEY
from dockcast.operators.windows import DEFAULT_WINDOWS, SlidingWindows, bike_totals
from dockcast.schemas import BIKES, COMMUNE
from dockcast.sinks import Sink
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.sources.topics import Topic
from dockcast.streaming.distinct import make_deduplicating_sink
from dockcast.streaming.runner import DISABLE_NO_DATA_BATCHES, Run, consume, start

TOTALS_KEY = ("window", "date")
TOTALS_SCHEMA = "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, date STRING, num_bikes_available BIGINT"

# By default Spark filters late events using the previous batch's watermark, to support chained
# stateful operators. These queries have only one, so the watermark can apply without that lag.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def totals_table(path: str, count_col: str) -> KeyedTable:
    """Return the table of current totals, with each total's input row count in ``count_col``."""
    schema = f"{TOTALS_SCHEMA}, {count_col} BIGINT"
    return KeyedTable(path, schema, TOTALS_KEY, "week", utc_week("window.start"))


@dataclass(frozen=True)
class BikeTotals:
    """Streaming jobs for one municipality's bike totals, each with different output semantics."""

    topic: Topic
    municipality: str = MUNICIPALITY
    windows: SlidingWindows = DEFAULT_WINDOWS
    lateness: timedelta = TOTALS_LATENESS

    def start_complete(
        self, spark: SparkSession, sink: Sink, run: Run
    ) -> StreamingQuery:
        """Emit all totals after each batch. Late messages are never dropped."""
        return start(self._totals(spark, run, lateness=None), sink, "complete", run)

    def start_changed(
        self, spark: SparkSession, sink: Sink, run: Run, also: Sequence[Column] = ()
    ) -> StreamingQuery:
        """Emit the totals updated by each batch. Messages behind the watermark are dropped."""
        totals = self._totals(spark, run, self.lateness, also)
        return start(
            totals,
            sink,
            "update",
            run,
            _SINGLE_WATERMARK_SETTINGS | DISABLE_NO_DATA_BATCHES,
        )

    def start_closed(self, spark: SparkSession, sink: Sink, run: Run) -> StreamingQuery:
        """Emit each total once, when the watermark passes the end of its window."""
        totals = self._totals(spark, run, self.lateness)
        return start(totals, sink, "append", run, _SINGLE_WATERMARK_SETTINGS)

    def start_current(
        self, spark: SparkSession, sink: Sink, run: Run
    ) -> StreamingQuery:
        """Emit updated totals with a ``messages`` count. Late messages are never dropped."""
        totals = self._totals(
            spark, run, lateness=None, also=[F.count("*").alias("messages")]
        )
        return start(totals, sink, "update", run)

    def start_deduplicated(
        self, spark: SparkSession, sink: Sink, run: Run
    ) -> StreamingQuery:
        """Emit updated totals over deduplicated messages, with an ``updates`` count.

        The earliest received message per station and ``duedate`` is kept, regardless of processing
        order or how late a duplicate arrives.
        """
        state_table = KeyedTable(
            run.part("first-messages").progress,
            f"duedate TIMESTAMP, stationcode STRING, {BIKES} INT,"
            " received_at TIMESTAMP, message_id BIGINT",
            UPDATE_KEY,
            "day",
            utc_day("duedate"),
        )
        arrival_order = ["received_at", "message_id"]
        messages = (
            consume(
                spark, self.topic, STATION_FEED.only("stationcode", BIKES, COMMUNE), run
            )
            .filter(in_municipality(self.municipality))
            .dropna(subset=UPDATE_KEY)
            .select(*UPDATE_KEY, BIKES, *arrival_order)
        )

        def recompute_totals(updates: DataFrame, batch_df: DataFrame) -> DataFrame:
            nearby_df = self.windows.around(updates, batch_df, "duedate")
            totals = bike_totals(
                nearby_df, None, self.windows, also=[F.count("*").alias("updates")]
            )
            return totals.join(
                bike_totals(batch_df, None, self.windows), list(TOTALS_KEY), "left_semi"
            )

        return start(
            messages,
            make_deduplicating_sink(state_table, arrival_order, recompute_totals, sink),
            "append",
            run,
        )

    def _totals(
        self,
        spark: SparkSession,
        run: Run,
        lateness: timedelta | None,
        also: Sequence[Column] = (),
    ) -> DataFrame:
        messages = consume(spark, self.topic, STATION_FEED.only(BIKES, COMMUNE), run)
        return bike_totals(messages, self.municipality, self.windows, lateness, also)
