"""Shared CLI options and command registration helpers."""

import argparse
import os
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenkeel.calendars import Calendar
from evenkeel.sources.sinks import write_parquet

Handler = Callable[[SparkSession, argparse.Namespace], None]
Option = tuple[str, dict[str, Any]]


class CommandGroup:
    """Registry of subcommands. Each uses its handler's name, and its docstring as help text."""

    def __init__(self) -> None:
        self._commands: dict[Handler, tuple[Option, ...]] = {}

    def command(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._commands[handler] = options
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, options in self._commands.items():
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            for flag, settings in options:
                parser.add_argument(flag, **settings)
            parser.set_defaults(run=handler)


def option(flag: str, help: str, **settings: Any) -> Option:
    if settings.get("default") is not None:
        help += " (default: %(default)s)"
    return flag, {"help": help, **settings}


class PathArgument(str):
    """Marker type for arguments that are file or directory paths."""


def path(flag: str, help: str, required: bool = True, **settings: Any) -> Option:
    return option(
        flag, help, type=PathArgument, metavar="PATH", required=required, **settings
    )


def find_paths_inside_output(args: argparse.Namespace) -> list[str]:
    """Return other path arguments at or under ``--output``, which an overwrite would delete."""

    def normalize(uri: str) -> str:
        return (uri if "://" in uri else os.path.abspath(uri)).rstrip("/") + "/"

    other_args = dict(vars(args))
    output = other_args.pop("output", None)
    return [
        value
        for arg in other_args.values()
        for value in (arg if isinstance(arg, list) else [arg])
        if output
        and isinstance(value, PathArgument)
        and normalize(value).startswith(normalize(output))
    ]


def date_option(flag: str, help: str, default: date | None = None) -> Option:
    return option(
        flag, help, type=date.fromisoformat, metavar="YYYY-MM-DD", default=default
    )


def calendar_options(default: Calendar, end: date, end_help: str) -> tuple[Option, ...]:
    return (
        date_option("--start", "first sampled date", default.start),
        date_option("--end", end_help, end),
        option(
            "--step-days", "days between samples", type=int, default=default.step_days
        ),
    )


ROWS_OPTION = option("--rows", "how many rows to print", type=int, default=50)
RESULT_OPTIONS = (
    path("--output", "store the result instead of printing it", required=False),
    ROWS_OPTION,
)


def write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    """Write a DataFrame to Parquet or print it, according to the ``RESULT_OPTIONS`` arguments."""
    if args.output:
        write_parquet(df, args.output)
    else:
        df.show(args.rows, truncate=False)
