"""Run the application end to end, with file-based substitutes for the broker and database."""

from collections.abc import Callable
from dataclasses import replace
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import MUNICIPALITY
from dockcast.operators.windows import with_window_bounds
from dockcast.sinks import Sink
from dockcast.sinks.documents import FolderCollection, make_document_sink
from dockcast.sinks.result_log import ResultLog, get_latest_versions
from dockcast.sources import tables
from dockcast.sources.topics import FolderTopic
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.application import Application, Route
from dockcast.streaming.bike_totals import TOTALS_KEY, TOTALS_SCHEMA
from dockcast.streaming.replay import WeeklyReplay
from dockcast.streaming.runner import Run, process_all_available, running
from dockcast.streaming.weather import LABELLED_AVERAGES_KEY, LABELLED_AVERAGES_SCHEMA


def feeds_to_results(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Stream raw responses through both topics to two JSON Lines logs and join the results."""
    folder = resolve_work_folder(spark, "application", output)
    totals = ResultLog(join(folder, "bike_totals"), TOTALS_SCHEMA)
    averages = ResultLog(join(folder, "weather_averages"), LABELLED_AVERAGES_SCHEMA)
    app = _build_application(
        spark, data_dir, folder, municipality, totals.append, averages.append
    )
    app.run(Run.inside(folder))
    latest_totals = get_latest_versions(totals.read(spark), TOTALS_KEY)
    return _join_totals_and_averages(latest_totals, averages.last_batch(spark))


def live_continuous_run(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Run all four jobs continuously until they are idle and return the latest documents.

    Newly published and previously captured messages are replayed together to the running consumers,
    in arrival order and one week at a time. Station messages that exceed the allowed lateness when
    their week is replayed are dropped; all others update their totals.
    """
    folder = resolve_work_folder(spark, "live", output)
    totals = FolderCollection(folder, "documents", "bike_totals")
    averages = FolderCollection(folder, "documents", "weather_averages")
    sinks = make_document_sink(totals, TOTALS_KEY), make_document_sink(
        averages, LABELLED_AVERAGES_KEY
    )
    app = _build_application(spark, data_dir, folder, municipality, *sinks)
    run = Run.inside(folder, continuous=True)

    def build_replay(
        name: str, route: Route, captured_topic: FolderTopic
    ) -> WeeklyReplay:
        return WeeklyReplay(
            spark, join(folder, "replays", name), route.topic, captured_topic
        )

    with running(app.start_producers(run)) as producers:
        process_all_available(producers)
        station_replay = build_replay(
            "station", app.stations, tables.station_topic(data_dir)
        )
        weather_replay = build_replay(
            "weather", app.weather, tables.weather_topic(data_dir)
        )
        replay_app = replace(
            app,
            stations=replace(app.stations, topic=station_replay.topic),
            weather=replace(app.weather, topic=weather_replay.topic),
        )
        with running(replay_app.start_consumers(run)) as consumers:
            process_all_available(consumers)
            for week in sorted({*station_replay.waiting(), *weather_replay.waiting()}):
                station_replay.deliver([week])
                weather_replay.deliver([week])
                process_all_available(consumers)
    return _join_totals_and_averages(
        get_latest_versions(totals.read(spark, TOTALS_SCHEMA), TOTALS_KEY),
        averages.last_batch(spark, LABELLED_AVERAGES_SCHEMA),
    )


def _build_application(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    municipality: str,
    totals: Sink,
    averages: Sink,
) -> Application:
    def build_route(
        name: str, read_responses: Callable[..., DataFrame], sink: Sink
    ) -> Route:
        topic = FolderTopic(join(folder, "topics", name)).create(spark)
        return Route(read_responses(spark, data_dir, streaming=True), topic, sink)

    return Application(
        build_route("station", tables.station_responses, totals),
        build_route("weather", tables.weather_responses, averages),
        municipality=municipality,
    )


def _join_totals_and_averages(totals: DataFrame, averages: DataFrame) -> DataFrame:
    averages = averages.drop("window_start", "window_end").withColumnRenamed(
        "date_only", "date"
    )
    join_keys = ["window_start", "window_end", "date"]
    return with_window_bounds(totals).join(
        with_window_bounds(averages), join_keys, "full"
    )
