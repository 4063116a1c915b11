"""Command-line interface: `python -m tallyhouse JOB --data-dir FEEDS --out-dir WAREHOUSE`, plus per-job options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tallyhouse.jobs import WAREHOUSE_PACKAGES, discover_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.tables import Warehouse

_READERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _argparse_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is UnionType:
        return _argparse_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", **_argparse_options(get_args(annotation)[0])}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _READERS.get(annotation, annotation)}
    )


def build_parser(
    packages: Sequence[str] = WAREHOUSE_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only arguments as options."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the raw feeds"
        )
        subparser.add_argument(
            "--out-dir",
            help="the warehouse folder; without it, nothing outlasts the run",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        annotations = get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = "--" + option.replace("_", "-")
            kwargs = _argparse_options(annotations[option])
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = WAREHOUSE_PACKAGES
) -> None:
    """Run a job. If `--out-dir` is set, a report that writes no tables itself is published under its job name."""
    options = vars(build_parser(packages).parse_args(argv))
    name, data_dir, out_dir, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "out_dir", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    job = discover_jobs(packages)[name]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, out_dir, **options)
    else:
        result = job(spark, data_dir, **options)
        if out_dir:
            result = Warehouse(spark, out_dir).publish(name, result)
    result.show(num_rows)
