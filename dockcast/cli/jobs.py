"""CLI subcommands for the producer, consumer and maintenance jobs."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.cli import options as opt
from dockcast.cli.options import (
    run_config_from_args,
    topic_from_args,
    windows_from_args,
)
from dockcast.defaults import JOIN_LATENESS, TOTALS_LATENESS
from dockcast.maintenance import compaction
from dockcast.maintenance.republish import republish_readings
from dockcast.sinks import Sink
from dockcast.sinks.console import print_batch
from dockcast.sinks.documents import make_document_sink, open_collection
from dockcast.sinks.result_log import ResultLog
from dockcast.sources import tables
from dockcast.sources.responses import read_responses
from dockcast.sources.topics import FolderTopic, Topic
from dockcast.streaming import archive, combined, producers, stations, weather
from dockcast.streaming.application import Application, Route
from dockcast.streaming.bike_totals import (
    TOTALS_KEY,
    TOTALS_SCHEMA,
    BikeTotals,
    totals_table,
)
from dockcast.streaming.weather import LABELLED_AVERAGES_KEY, LABELLED_AVERAGES_SCHEMA

Action = Callable[[SparkSession, Namespace], None]
StreamStarter = Callable[..., StreamingQuery]

_COMMANDS: dict[Action, tuple[opt.OptionGroup, ...]] = {}

_PRODUCER_OPTIONS = (
    opt.required_option("--source", "landed responses"),
    opt.responses,
    opt.single_topic_options,
)
_TOTALS_OPTIONS = (opt.single_topic_options, opt.municipality, opt.windows)
_WATERMARKED_TOTALS_OPTIONS = (*_TOTALS_OPTIONS, opt.lateness(TOTALS_LATENESS))
_FILE_SINK_OPTIONS = (opt.output, opt.durable_run_options)
_DOCUMENT_SINK_OPTIONS = (
    opt.document_store,
    opt.required_option("--collection", "its name"),
    opt.durable_run_options,
)
_APPLICATION_OPTIONS = (
    opt.required_option("--station-source", "landed station responses"),
    opt.required_option("--weather-source", "landed weather responses"),
    opt.responses,
    opt.station_weather_topic_options,
    opt.municipality,
    opt.windows,
    opt.lateness(TOTALS_LATENESS),
)


def _register_command(*option_groups: opt.OptionGroup) -> Callable[[Action], Action]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(action: Action) -> Action:
        _COMMANDS[action] = option_groups
        return action

    return register


def add_commands(subparsers) -> None:
    """Add a subcommand to ``subparsers`` for each registered job."""
    for action, option_groups in _COMMANDS.items():
        name = action.__name__.replace("_", "-")
        parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        parser.set_defaults(action=action)
        for add_group in option_groups:
            add_group(parser)


def _read_response_stream(
    spark: SparkSession, args: Namespace, source: str
) -> DataFrame:
    return read_responses(
        spark, source, args.layout, streaming=True, bytes_per_batch=args.response_bytes
    )


def _run_producer(
    start_query: StreamStarter, spark: SparkSession, args: Namespace
) -> None:
    responses = _read_response_stream(spark, args, args.source)
    topic = topic_from_args(args, args.topic)
    start_query(
        responses, topic, run_config_from_args(spark, args), args.position
    ).awaitTermination()


def _run_consumer(
    start_query: StreamStarter,
    target: Sink | str,
    spark: SparkSession,
    args: Namespace,
    **kwargs: object
) -> None:
    start_query(
        spark,
        topic_from_args(args, args.topic),
        target,
        run_config_from_args(spark, args),
        **kwargs
    ).awaitTermination()


def _totals(args: Namespace, lateness: timedelta = TOTALS_LATENESS) -> BikeTotals:
    return BikeTotals(
        topic_from_args(args, args.topic),
        args.municipality,
        windows_from_args(args),
        lateness,
    )


def _build_document_sink(
    args: Namespace, collection: str, key_columns: tuple[str, ...]
) -> Sink:
    return make_document_sink(
        open_collection(args.connection, args.database, collection), key_columns
    )


def _get_station_and_weather_topics(args: Namespace) -> tuple[Topic, Topic]:
    return topic_from_args(args, args.station_topic), topic_from_args(
        args, args.weather_topic
    )


def _run_application(
    spark: SparkSession, args: Namespace, totals_sink: Sink, averages_sink: Sink
) -> None:
    sources = (args.station_source, args.weather_source)
    routes = []
    for source, topic, sink in zip(
        sources,
        _get_station_and_weather_topics(args),
        (totals_sink, averages_sink),
        strict=True,
    ):
        if isinstance(topic, FolderTopic):
            topic.create(spark)
        responses = _read_response_stream(spark, args, source)
        routes.append(Route(responses, topic, sink))
    app = Application(
        *routes,
        args.position,
        args.municipality,
        windows_from_args(args),
        args.lateness
    )
    app.run(run_config_from_args(spark, args))


@_register_command(*_PRODUCER_OPTIONS, opt.durable_run_options)
def publish_stations(spark: SparkSession, args: Namespace) -> None:
    """Publish one record from each landed station response."""
    _run_producer(producers.start_station_producer, spark, args)


@_register_command(*_PRODUCER_OPTIONS, opt.durable_run_options)
def publish_weather(spark: SparkSession, args: Namespace) -> None:
    """Publish one hourly entry from each landed weather response."""
    _run_producer(producers.start_weather_producer, spark, args)


@_register_command(*_TOTALS_OPTIONS, opt.console_run_options)
def bike_totals_console(spark: SparkSession, args: Namespace) -> None:
    """Print all sliding-window bike totals after each batch."""
    _totals(args).start_complete(
        spark, print_batch, run_config_from_args(spark, args)
    ).awaitTermination()


@_register_command(*_WATERMARKED_TOTALS_OPTIONS, *_FILE_SINK_OPTIONS)
def bike_totals_json(spark: SparkSession, args: Namespace) -> None:
    """Append each updated bike total to a JSON Lines log."""
    result_log = ResultLog(args.output, TOTALS_SCHEMA)
    job = _totals(args, args.lateness)
    job.start_changed(
        spark, result_log.append, run_config_from_args(spark, args)
    ).awaitTermination()


@_register_command(*_WATERMARKED_TOTALS_OPTIONS, *_DOCUMENT_SINK_OPTIONS)
def bike_totals_documents(spark: SparkSession, args: Namespace) -> None:
    """Insert each updated bike total into a document collection."""
    sink = _build_document_sink(args, args.collection, TOTALS_KEY)
    job = _totals(args, args.lateness)
    job.start_changed(spark, sink, run_config_from_args(spark, args)).awaitTermination()


@_register_command(*_WATERMARKED_TOTALS_OPTIONS, *_FILE_SINK_OPTIONS)
def bike_totals_closed(spark: SparkSession, args: Namespace) -> None:
    """Append each bike total to a Parquet table once, when its window has closed."""
    table = ResultLog(args.output, TOTALS_SCHEMA, "parquet")
    job = _totals(args, args.lateness)
    job.start_closed(
        spark, table.append, run_config_from_args(spark, args)
    ).awaitTermination()


@_register_command(*_TOTALS_OPTIONS, *_FILE_SINK_OPTIONS)
def bike_totals_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain a keyed table with the current bike total for each window."""
    table = totals_table(args.output, "messages")
    _totals(args).start_current(
        spark, table.amend, run_config_from_args(spark, args)
    ).awaitTermination()


@_register_command(*_TOTALS_OPTIONS, *_FILE_SINK_OPTIONS)
def bike_totals_distinct(spark: SparkSession, args: Namespace) -> None:
    """Maintain bike totals over deduplicated station updates."""
    table = totals_table(args.output, "updates")
    _totals(args).start_deduplicated(
        spark, table.amend, run_config_from_args(spark, args)
    ).awaitTermination()


@_register_command(opt.single_topic_options, opt.windows, opt.console_run_options)
def weather_averages_console(spark: SparkSession, args: Namespace) -> None:
    """Print all sliding-window weather averages after each batch."""
    _run_consumer(
        weather.start_averages,
        print_batch,
        spark,
        args,
        windows=windows_from_args(args),
    )


@_register_command(opt.single_topic_options, opt.windows, *_FILE_SINK_OPTIONS)
def weather_averages_json(spark: SparkSession, args: Namespace) -> None:
    """Append all weather averages to a JSON Lines log after each batch."""
    sink = ResultLog(args.output, LABELLED_AVERAGES_SCHEMA).append
    _run_consumer(
        weather.start_averages,
        sink,
        spark,
        args,
        windows=windows_from_args(args),
        labelled=True,
    )


@_register_command(opt.single_topic_options, opt.windows, *_DOCUMENT_SINK_OPTIONS)
def weather_averages_documents(spark: SparkSession, args: Namespace) -> None:
    """Insert all weather averages into a document collection after each batch."""
    sink = _build_document_sink(args, args.collection, LABELLED_AVERAGES_KEY)
    _run_consumer(
        weather.start_averages,
        sink,
        spark,
        args,
        windows=windows_from_args(args),
        labelled=True,
    )


@_register_command(opt.single_topic_options, *_FILE_SINK_OPTIONS)
def weather_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the latest weather reading for each hour."""
    _run_consumer(weather.start_hourly, args.output, spark, args)


@_register_command(
    opt.station_weather_topic_options,
    opt.municipality,
    opt.windows,
    opt.lateness(JOIN_LATENESS),
    opt.console_run_options,
    opt.option(
        "--brief", action="store_true", help="print only the day and the three measures"
    ),
    opt.option(
        "--close", action="store_true", help="at the end, also print the open windows"
    ),
)
def bikes_weather_console(spark: SparkSession, args: Namespace) -> None:
    """Join the station and weather topics on event time and print each window when it closes."""
    columns_to_drop = ("window", "pairs") if args.brief else ()

    def print_windows(batch_df: DataFrame, batch_id: str) -> None:
        print_batch(batch_df.drop(*columns_to_drop), batch_id)

    windows = windows_from_args(args)
    run_config = run_config_from_args(spark, args)
    job = combined.BikesWithWeather(
        *_get_station_and_weather_topics(args),
        args.municipality,
        windows,
        args.lateness
    )
    job.start_windows(spark, print_windows, run_config).awaitTermination()
    if args.close:
        print_windows(job.open_windows(spark, run_config), "open")


@_register_command(
    opt.station_weather_topic_options, opt.municipality, *_FILE_SINK_OPTIONS
)
def bikes_weather_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table that joins the station and weather topics by hour."""
    job = combined.BikesWithWeather(
        *_get_station_and_weather_topics(args), args.municipality
    )
    job.start_hours(
        spark, args.output, run_config_from_args(spark, args)
    ).awaitTermination()


@_register_command(opt.single_topic_options, opt.data, *_FILE_SINK_OPTIONS)
def running_relation(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running regression of bike counts on stored weather for each municipality."""
    read_weather = partial(tables.weather_readings, data_dir=args.data)
    _run_consumer(
        combined.start_relation, args.output, spark, args, read_weather=read_weather
    )


@_register_command(opt.single_topic_options, *_FILE_SINK_OPTIONS)
def station_states(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the latest bike and dock counts for each station."""
    _run_consumer(stations.start_latest_state, args.output, spark, args)


@_register_command(opt.single_topic_options, *_FILE_SINK_OPTIONS)
def station_alerts(spark: SparkSession, args: Namespace) -> None:
    """Log an alert when a station becomes empty or full, and when it recovers."""
    _run_consumer(stations.start_alerts, args.output, spark, args)


@_register_command(opt.single_topic_options, *_FILE_SINK_OPTIONS)
def station_sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each station's activity sessions on the topic."""
    _run_consumer(stations.start_sessions, args.output, spark, args)


@_register_command(opt.single_topic_options, *_FILE_SINK_OPTIONS)
def station_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the station topic by day and quarantine invalid messages."""
    _run_consumer(archive.start_archive, args.output, spark, args)


@_register_command(opt.station_weather_topic_options, *_FILE_SINK_OPTIONS)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hourly volume and freshness metrics for both topics."""
    run_config = run_config_from_args(spark, args)
    combined.start_monitor(
        spark, *_get_station_and_weather_topics(args), args.output, run_config
    ).awaitTermination()


@_register_command(*_APPLICATION_OPTIONS, *_FILE_SINK_OPTIONS)
def all_to_json(spark: SparkSession, args: Namespace) -> None:
    """Run both producers and both consumers, writing two JSON Lines logs."""
    totals_log = ResultLog(join(args.output, "bike_totals"), TOTALS_SCHEMA)
    averages_log = ResultLog(
        join(args.output, "weather_averages"), LABELLED_AVERAGES_SCHEMA
    )
    _run_application(spark, args, totals_log.append, averages_log.append)


@_register_command(*_APPLICATION_OPTIONS, opt.document_store, opt.durable_run_options)
def all_to_documents(spark: SparkSession, args: Namespace) -> None:
    """Run both producers and both consumers, writing two document collections."""
    totals_sink = _build_document_sink(args, "bike_totals", TOTALS_KEY)
    averages_sink = _build_document_sink(
        args, "weather_averages", LABELLED_AVERAGES_KEY
    )
    _run_application(spark, args, totals_sink, averages_sink)


@_register_command(opt.data, opt.single_topic_options, opt.zone)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Replay the stored station history into a topic."""
    readings = tables.station_readings(spark, args.data)
    republish_readings(readings, topic_from_args(args, args.topic), args.zone)


@_register_command(
    opt.required_option("--log", "a JSON Lines log of bike totals"), opt.output
)
def compact_log(spark: SparkSession, args: Namespace) -> None:
    """Compact a log of running bike totals to the latest row per window."""
    compaction.compact_log(spark, args.log, args.output)
