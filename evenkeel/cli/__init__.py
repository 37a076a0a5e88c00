"""Command-line interface. For usage, run ``python -m evenkeel <command> --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from evenkeel.cli import general, rewards, stake
from evenkeel.cli.options import find_paths_inside_output
from evenkeel.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenkeel",
        description="Measure how concentrated stake and rewards are over time.",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for group in (rewards.commands, stake.commands, general.commands):
        group.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a SparkSession if none is provided."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if conflicting_paths := find_paths_inside_output(args):
        parser.error(
            f"overwriting {args.output} would destroy {', '.join(conflicting_paths)}"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
