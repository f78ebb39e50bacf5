"""Shared CLI option groups and helpers that build configuration from the parsed arguments."""

import os
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from dockcast import defaults
from dockcast.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from dockcast.sources.topics import FolderTopic, KafkaTopic, Topic
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.runner import Run

OptionGroup = Callable[[ArgumentParser], object]

CONNECTION_ENV_VAR = "DOCKCAST_CONNECTION"

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``10m``, ``2h`` or ``1d``."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 10m, 2h or 1d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def position(text: str) -> int | None:
    """Parse a record position, returning None for ``all``."""
    return None if text == "all" else int(text)


def pair(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


KEY_VALUE_OPTION_KWARGS = {
    "type": pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def option(*flags: str, **kwargs) -> OptionGroup:
    """Build a single-option group, forwarding all arguments to ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def required_option(flag: str, help_text: str) -> OptionGroup:
    """Build a group with one required string option."""
    return option(flag, required=True, help=help_text)


def lateness(default: timedelta) -> OptionGroup:
    """Build the ``--lateness`` option, which sets the watermark delay for out-of-order messages."""
    help_text = "how long to wait for late messages (default: %(default)s)"
    return option("--lateness", type=duration, default=default, help=help_text)


data = required_option("--data", "the folder that holds the stored tables")
output = required_option("--output", "the folder to write to")
municipality = option(
    "--municipality", default=defaults.MUNICIPALITY, help="default: %(default)s"
)
zone = option(
    "--zone", default=defaults.LOCAL_ZONE, help="local time zone (default: %(default)s)"
)


def responses(parser: ArgumentParser) -> None:
    """Add options for landed responses: storage layout, record to publish and batch size."""
    parser.add_argument(
        "--layout",
        choices=["table", "files"],
        default="table",
        help="a Parquet table of responses, or one file per response (default: %(default)s)",
    )
    parser.add_argument(
        "--position",
        type=position,
        default=defaults.PUBLISHED_POSITION,
        help="the record to publish, counted from 1, or all (default: %(default)s)",
    )
    parser.add_argument(
        "--response-bytes",
        type=int,
        default=defaults.RESPONSE_BYTES_PER_BATCH,
        help="bytes of responses per batch (default: %(default)s)",
    )


def topics(*flags: str) -> OptionGroup:
    """Build a group with one option per topic plus the shared connection options."""

    def add_options(parser: ArgumentParser) -> None:
        for flag in flags:
            parser.add_argument(
                flag, required=True, help="a Kafka topic, or else a folder"
            )
        parser.add_argument(
            "--brokers", help="Kafka servers; without them, topics are folders"
        )
        parser.add_argument(
            "--kafka-option",
            help="passed to the Kafka connector",
            **KEY_VALUE_OPTION_KWARGS,
        )
        parser.add_argument(
            "--batch-bytes",
            type=int,
            help="bytes of a folder topic per batch; later batches can be late (default: all)",
        )
        parser.add_argument(
            "--starting",
            choices=["earliest", "latest"],
            default="earliest",
            help="where a consumer without saved progress begins (default: %(default)s)",
        )

    return add_options


single_topic_options = topics("--topic")
station_weather_topic_options = topics("--station-topic", "--weather-topic")


def topic_from_args(args: Namespace, name: str) -> Topic:
    """Return a Kafka topic for ``name`` if brokers are configured, otherwise a folder topic."""
    if args.brokers:
        return KafkaTopic(args.brokers, name, args.starting, dict(args.kafka_option))
    return FolderTopic(name, args.starting, bytes_per_batch=args.batch_bytes)


def _build_run_options(resumable: bool) -> OptionGroup:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--progress",
            required=resumable,
            help="the folder from which a restart resumes",
        )
        parser.add_argument(
            "--continuous",
            action="store_true",
            help="keep running once the backlog is done",
        )
        parser.add_argument(
            "--interval",
            type=duration,
            default=timedelta(0),
            help="least time between batches",
        )

    return add_options


# Jobs that persist results need a checkpoint to resume from; it is optional for console jobs.
durable_run_options = _build_run_options(resumable=True)
console_run_options = _build_run_options(resumable=False)


def run_config_from_args(spark: SparkSession, args: Namespace) -> Run:
    """Build the job's checkpoint and trigger configuration from ``args``."""
    return Run(
        resolve_work_folder(spark, "progress", args.progress),
        args.continuous,
        args.interval,
    )


def windows(parser: ArgumentParser) -> None:
    """Add the window length and slide interval options."""
    for flag, default in (
        ("--window", DEFAULT_WINDOWS.length),
        ("--slide", DEFAULT_WINDOWS.slide),
    ):
        parser.add_argument(
            flag, type=duration, default=default, help="default: %(default)s"
        )


def windows_from_args(args: Namespace) -> SlidingWindows:
    """Build the sliding-window configuration from ``args``."""
    return SlidingWindows(args.window, args.slide)


def document_store(parser: ArgumentParser) -> None:
    """Add connection and database options. Prefer the environment variable for URIs with passwords."""
    parser.add_argument(
        "--connection",
        default=os.environ.get(CONNECTION_ENV_VAR),
        required=CONNECTION_ENV_VAR not in os.environ,
        help=f"a MongoDB URI, or else a folder (default: ${CONNECTION_ENV_VAR})",
    )
    parser.add_argument("--database", required=True)
