"""Command-line interface: ``python -m spanloom JOB DATA_ROOT [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from spanloom.catalog import discover_queries
from spanloom.session import create_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, and write its result as Parquet or print its first rows."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("spanloom").setLevel(logging.INFO)
    result = job(spark or create_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_rows, truncate=80)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spanloom", description="Run a job on a data root."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_queries().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", metavar="DATA_ROOT", help="the folder with the inputs"
        )
        command.add_argument(
            "--result", metavar="DIR", help="write the result to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --result"
        )
        _add_options(command, job)
    return parser


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter after ``data_dir``, inferring types from defaults."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        option_kwargs = {"default": default, "help": "default: %(default)s"}
        if default is inspect.Parameter.empty:
            command.add_argument(flag, required=True)
        elif parameter.name == "out_dir":
            command.add_argument(
                flag, help="the folder of written tables; default: a scratch one"
            )
        elif isinstance(default, bool):
            command.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            command.add_argument(flag, nargs="+", **option_kwargs)
        else:
            arg_type = (
                _parse_timestamp if isinstance(default, datetime) else type(default)
            )
            command.add_argument(flag, type=arg_type, **option_kwargs)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
