"""Argument parsing and command dispatch."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tierlens.cli.commands import COMMANDS
from tierlens.cli.options import OPTIONS
from tierlens.distributed.staging import scratch_scope
from tierlens.plans.analyze import NoAnalysis
from tierlens.session import get_spark
from tierlens.sources.publishing import resolve_path
from tierlens.sources.quarantine import BadInputError
from tierlens.sources.replay_store import NoSuchVersion


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command. Parameters without a default become required options."""
    parser = argparse.ArgumentParser(
        "tierlens", description="Skill-tier analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            option = OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{option.flag or parameter.name.replace('_', '-')}",
                dest=parameter.name,
                help=option.help
                + (
                    ""
                    if required or not parameter.default
                    else " (default: %(default)s)"
                ),
                required=required,
                default=None if required else parameter.default,
                **option.parsing,
            )
    return parser


def _load_inputs(spark: SparkSession, args: dict) -> dict:
    """Load the input options. Inputs under the same job output directory are pinned to the same run."""
    loaded_args, pinned_generations = dict(args), {}
    for name, value in args.items():
        if value is not None and (loader := OPTIONS[name].load):
            is_list = isinstance(value, list)
            paths = [
                resolve_path(spark, path, pinned_generations)
                for path in (value if is_list else [value])
            ]
            loaded_args[name] = loader(spark, paths if is_list else paths[0])
    return loaded_args


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args.pop("command")]
    spark = get_spark()
    try:
        with scratch_scope(spark):
            command(spark, **_load_inputs(spark, args))
    except (
        NoAnalysis,
        NoSuchVersion,
        BadInputError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        print(
            f"{error.getMessageParameters()['outputPath']} already exists; name a new --out",
            file=sys.stderr,
        )
        return 1
    return 0
