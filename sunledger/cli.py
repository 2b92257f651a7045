"""Command-line interface: `python -m sunledger JOB DATA_DIR [NAME=VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sunledger.queries import (
    access,
    collection,
    crawl,
    extraction,
    learning,
    ledgers,
    places,
    quality,
    records,
    reports,
    storage,
    streams,
)
from sunledger.session import build_session

_JOB_MODULES = (
    *(crawl, extraction, collection, records, streams, storage),
    *(access, quality, reports, ledgers, places, learning),
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job modules whose first parameters are `spark, data_dir`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="sunledger",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="a store, or a folder of Parquet tables"
    )
    parser.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        metavar="NAME=VALUE",
        help="the job's parameters, as JSON or text",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not to the screen",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    job_kwargs = dict(args.parameters)
    accepted_params = dict(list(inspect.signature(job).parameters.items())[2:])
    if unknown_params := sorted(job_kwargs.keys() - accepted_params):
        parser.error(
            f"{args.job} has no parameter {unknown_params[0]}; it takes: {', '.join(accepted_params) or 'none'}"
        )
    for name, param in accepted_params.items():
        if param.default is param.empty and name not in job_kwargs:
            parser.error(f"{args.job} needs {name}=VALUE")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
