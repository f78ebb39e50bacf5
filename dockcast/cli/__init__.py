"""Command-line interface: one subcommand per job, plus ``report`` to run a plan on stored data."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import dockcast
from dockcast.cli import jobs, options, reports
from dockcast.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``action``."""
    parser = ArgumentParser(prog="dockcast", description=dockcast.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf", help="a Spark setting", **options.KEY_VALUE_OPTION_KWARGS
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs.add_commands(subparsers)
    reports.add_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, building a SparkSession unless ``spark`` is provided."""
    args = build_parser().parse_args(argv)
    args.action(spark or build_session(args.master, dict(args.conf)), args)
