"""The ``report`` command, which exposes each plan as a subcommand and its parameters as options."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from dockcast.cli import options
from dockcast.plans.catalog import PLANS
from dockcast.sinks.console import print_rows
from dockcast.sinks.exports import FORMAT_OPTIONS, export_table

# ``add_argument`` keyword arguments for each supported plan parameter.
_PARAMETER_OPTIONS = {
    "municipality": {"help": "default: %(default)s"},
    "zone": {"help": "local time zone (default: %(default)s)"},
    "position": {
        "type": int,
        "help": "the published record, from 1 (default: %(default)s)",
    },
    "count": {"type": int, "help": "how many to return (default: %(default)s)"},
    "cutoff": {
        "type": options.instant,
        "help": "end of settled history (default: %(default)s)",
    },
    "output": {
        "help": "where the plan keeps its tables and progress (default: a new folder)"
    },
    "file_format": {
        "choices": FORMAT_OPTIONS,
        "help": "of the plan's own export (default: %(default)s)",
    },
}


def add_command(subparsers) -> None:
    """Add the ``report PLAN`` subcommand to ``subparsers``."""
    report_parser = subparsers.add_parser(
        "report", help="Run a plan over a data folder."
    )
    plan_subparsers = report_parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan)
        summary = description.partition("\n")[0].replace("%", "%%")
        parser = plan_subparsers.add_parser(name, help=summary, description=description)
        parser.set_defaults(action=_run_report, plan=plan)
        options.data(parser)
        for parameter in _get_plan_parameters(plan):
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **_PARAMETER_OPTIONS[parameter.name]
            )
        parser.add_argument(
            "--save", help="write the result to this folder instead of printing it"
        )
        parser.add_argument("--save-as", choices=FORMAT_OPTIONS, default="parquet")


def _get_plan_parameters(plan: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _run_report(spark: SparkSession, args: Namespace) -> None:
    plan_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_plan_parameters(args.plan)
    }
    result_df = args.plan(spark, args.data, **plan_kwargs)
    if args.save:
        export_table(result_df, args.save, file_format=args.save_as)
    else:
        print_rows(result_df)
