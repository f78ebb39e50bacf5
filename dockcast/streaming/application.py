"""The end-to-end pipeline: from landed API responses through both topics to stored results."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockcast.defaults import MUNICIPALITY, PUBLISHED_POSITION, TOTALS_LATENESS
from dockcast.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from dockcast.sinks import Sink
from dockcast.sources.topics import Topic
from dockcast.streaming.bike_totals import BikeTotals
from dockcast.streaming.producers import start_station_producer, start_weather_producer
from dockcast.streaming.runner import Run, await_queries
from dockcast.streaming.weather import start_averages


@dataclass(frozen=True, eq=False)
class Route:
    """The response stream, topic and sink of one feed."""

    responses: DataFrame
    topic: Topic
    sink: Sink


@dataclass(frozen=True)
class Application:
    """Two producers and two consumers, which emit updated bike totals and all weather averages."""

    stations: Route
    weather: Route
    position: int | None = PUBLISHED_POSITION
    municipality: str = MUNICIPALITY
    windows: SlidingWindows = DEFAULT_WINDOWS
    lateness: timedelta = TOTALS_LATENESS

    def start_producers(self, run: Run) -> Iterator[StreamingQuery]:
        """Start the producers lazily, yielding each query as it starts."""
        for start_producer, route, job_name in (
            (start_station_producer, self.stations, "station-producer"),
            (start_weather_producer, self.weather, "weather-producer"),
        ):
            yield start_producer(
                route.responses, route.topic, run.part(job_name), self.position
            )

    def start_consumers(self, run: Run) -> Iterator[StreamingQuery]:
        """Start the consumers lazily, yielding each query as it starts."""
        spark = self.stations.responses.sparkSession
        jobs = BikeTotals(
            self.stations.topic, self.municipality, self.windows, self.lateness
        )
        yield jobs.start_changed(spark, self.stations.sink, run.part("bike-totals"))
        yield start_averages(
            spark,
            self.weather.topic,
            self.weather.sink,
            run.part("weather-averages"),
            self.windows,
            labelled=True,
        )

    def run(self, run: Run) -> None:
        """Run all four jobs.

        A continuous run executes them concurrently and indefinitely. Otherwise they process the
        backlog, producers first. If a query fails, the others are stopped and its error is raised.
        """
        if run.continuous:
            await_queries(chain(self.start_consumers(run), self.start_producers(run)))
        else:
            await_queries(self.start_producers(run))
            await_queries(self.start_consumers(run))
