"""Command-line interface: ``python -m rangeledger JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from types import UnionType

from rangeledger.jobs import JOBS
from rangeledger.session import build_session

_PARSERS = {
    int: int,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_argparse_kwargs(type_hint: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    if isinstance(type_hint, UnionType):
        return _get_argparse_kwargs(typing.get_args(type_hint)[0])
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(type_hint) in (Sequence, Iterable):
        return {"nargs": "+", **_get_argparse_kwargs(typing.get_args(type_hint)[0])}
    return {"type": _PARSERS[type_hint]}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="rangeledger", description="Run one job of the card refund desk."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="folder of input tables, or the output folder of earlier jobs",
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new folder as Parquet instead of showing it",
        )
        type_hints = typing.get_type_hints(job)
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=param.default,
                **_get_argparse_kwargs(type_hints[param.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
