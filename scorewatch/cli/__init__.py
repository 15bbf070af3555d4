"""Command-line entry points for schedulers.

Every option falls back to the environment variable of the same name, so --sample-n can also be
set with SAMPLE_N. A table argument is a catalog name, or a path if it contains a slash.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scorewatch.cli.commands import COMMANDS
from scorewatch.errors import ScorewatchError
from scorewatch.session import build_session

logger = logging.getLogger("scorewatch")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command and return its exit code: 1 on drift or data errors, otherwise 0."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"scorewatch {args.command}"), args)
    except ScorewatchError as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser
