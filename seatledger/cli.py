"""Command-line interface. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatledger import registry
from seatledger.errors import InputError
from seatledger.jobs import commands as job_commands
from seatledger.run_log import log
from seatledger.school_calendar import school_year
from seatledger.session import build_session
from seatledger.sources.csv_files import write_csv
from seatledger.sources.inputs import Inputs
from seatledger.sources.outputs import Outputs
from seatledger.sources.tables import RETAINED_VERSIONS
from seatledger.streaming import commands as stream_commands
from seatledger.streaming.commands import Feeds

# Maps each command group name to (help text, functions by command name).
Groups = Mapping[str, tuple[str, Mapping[str, Callable]]]

GROUPS = {
    "report": ("compute a report from the input tables", registry.REPORTS),
    "step": ("show an intermediate result of a report", registry.STEPS),
    "job": (
        "change the output tables",
        registry.collect_public_functions(job_commands),
    ),
    "stream": (
        "keep output tables current from feeds",
        registry.collect_public_functions(stream_commands),
    ),
}


def build_parser(offered: Groups = GROUPS) -> argparse.ArgumentParser:
    """Build the argument parser for `seatledger GROUP NAME [options]`."""
    parser = argparse.ArgumentParser(prog="seatledger")
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    group_parsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (help_text, functions) in offered.items():
        subparsers = group_parsers.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, function in functions.items():
            doc = inspect.getdoc(function)
            command_parser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_command_options(command_parser, function)
    return parser


def main(argv: Sequence[str] | None = None, offered: Groups = GROUPS) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    parameters = inspect.signature(args.function).parameters.values()
    try:
        result = args.function(
            *[_resolve_argument(param, args, spark) for param in parameters]
        )
    except InputError as error:
        print(f"seatledger: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _show_or_save_result(result, args)
    return 0


def _add_command_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        if name in ("data", "data_dir"):
            parser.add_argument(
                "--data", required=True, help="input folder, or catalog:DATABASE"
            )
        elif name == "outputs":
            parser.add_argument(
                "--outputs", required=True, help="folder of the output tables"
            )
            parser.add_argument(
                "--kept-versions",
                type=int,
                default=RETAINED_VERSIONS,
                help="how many of the versions of a table that this run writes stay on disk",
            )
        elif name == "feeds":
            parser.add_argument(
                "--feeds", required=True, help="folder with a subfolder per feed"
            )
            parser.add_argument(
                "--interval", help="keep running, with a batch every '1 minute'"
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that are new"
            )
        elif name != "spark":
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_build_scalar_option(parameter)
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="new folder for the result, instead of showing it"
        )
        parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def _build_scalar_option(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.name.endswith("year"):
        converter = school_year
    else:
        converter = (
            date.fromisoformat if parameter.annotation is date else parameter.annotation
        )
    if parameter.default is parameter.empty:
        return {"type": converter, "required": True}
    help_text = None if parameter.default == "" else f"default: {parameter.default}"
    return {"type": converter, "default": argparse.SUPPRESS, "help": help_text}


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, spark: SparkSession
) -> object:
    match parameter.name:
        case "spark":
            return spark
        case "data_dir":
            return args.data
        case "data":
            return Inputs(spark, args.data)
        case "outputs":
            return Outputs(spark, args.outputs, args.kept_versions)
        case "feeds":
            return Feeds(spark, args.feeds, args.interval, args.files_per_batch)
        case _:
            return getattr(args, parameter.name, parameter.default)


def _show_or_save_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save is None:
        result.show(truncate=60)
    elif args.format == "csv":
        write_csv(result, args.save)
    else:
        result.write.parquet(args.save)
