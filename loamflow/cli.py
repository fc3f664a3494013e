"""Command-line interface: ``loamflow JOB INPUT... [options]``, with options derived from each job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import get_args

from pyspark.errors import AnalysisException

from loamflow.plans.catalog import Job, get_commands
from loamflow.session import build_session
from loamflow.sources.raw_files import HeaderOverrides

_OPTION_HELP = {
    "data_dir": "folder that holds the input tables as <name>.parquet",
    "output": "where to write",
    "station_input": "Parquet table to read in place of station_readings",
    "sensor_input": "Parquet table to read in place of the job's sensor lines or readings",
    "primary_input": "Parquet table to read in place of sensor_readings",
    "backup_input": "Parquet table to read in place of backup_readings",
    "light_input": "the CSV table lux_series",
    "weather_input": "the CSV table combined_weather",
    "downloads": "folder of CSV files to read in place of raw_files",
}


class _HeaderMappingAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        column, separator, header = values.partition("=")
        if not separator:
            parser.error(f"{option_string} takes COLUMN=HEADER")
        setattr(
            namespace,
            self.dest,
            {**(getattr(namespace, self.dest) or {}), column: header},
        )


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for param in list(inspect.signature(job).parameters.values())[1:]:
        flag = f"--{param.name.replace('_', '-')}"
        param_type = (get_args(param.annotation) or [param.annotation])[0]
        if param.default is param.empty:
            subparser.add_argument(param.name, help=_OPTION_HELP.get(param.name))
        elif param_type == HeaderOverrides:
            subparser.add_argument(
                flag,
                action=_HeaderMappingAction,
                metavar="COLUMN=HEADER",
                help="may be repeated",
            )
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            help_text = (
                _OPTION_HELP.get(param.name)
                if param.default is None
                else f"default: {param.default}"
            )
            subparser.add_argument(
                flag, type=param_type, default=param.default, help=help_text
            )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="store the result as a new Parquet table, without a preview",
    )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, defaulting to the jobs in ``loamflow.plans``."""
    parser = argparse.ArgumentParser(
        prog="loamflow", description="Run a Spark job, and preview or save its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_commands()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loamflow").setLevel(logging.INFO)

    try:
        result = job(build_session(), **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=False)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
