"""CLI for ``claimtally <job> --input DIR --output DIR`` and the quarterly run on raw downloads."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from claimtally.errors import ClaimtallyError
from claimtally.plans.catalog import JOBS
from claimtally.quarterly_run import report_on_downloads
from claimtally.session import build_session
from claimtally.workspace import is_local


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


# Input path parameter -> (flag, help text).
_INPUT_FLAGS = {
    "data_dir": ("--input", "folder with the input tables"),
    "archive_dir": ("--input", "folder with <year>/<quarter>T<year>.zip"),
    "registry_path": ("--registry", "registry CSV file, or a folder of them"),
}

# Optional job parameter -> (flag, type, help text).
_OPTIONS = {
    "account": ("--account", str, "exact description of the ledger account"),
    "n_archives": ("--archives", _positive_int, "number of archives to cover"),
    "base_name": ("--base-name", str, "name that the reports are named after"),
    "cutoff": ("--cutoff", str, "time of the publication"),
    "n_batches": ("--batches", _positive_int, "number of batches"),
    "ledger_encoding": (
        "--ledger-encoding",
        str,
        "character set of the CSV and TXT ledgers",
    ),
    "registry_encoding": (
        "--registry-encoding",
        str,
        "character set of the registry files",
    ),
    "legacy_encoding": (
        "--encoding",
        str,
        "character set of all files, such as iso-8859-1; else told from each file",
    ),
}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _OPTIONS:
            flag, arg_type, flag_help = _OPTIONS[name]
            help_text = (
                f"{flag_help} (default: %(default)s)"
                if parameter.default
                else flag_help
            )
            parser.add_argument(
                flag,
                dest=name,
                type=arg_type,
                default=parameter.default,
                help=help_text,
            )


def _with_parquet_output(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job so that its result is written to ``output_dir``, if given, as a new Parquet table."""

    def wrapper(spark: SparkSession, output_dir: str | None, **kwargs) -> DataFrame:
        result = job(spark, **kwargs)
        if not output_dir:
            return result
        result.write.parquet(output_dir)
        return spark.read.schema(result.schema).parquet(output_dir)

    return wrapper


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], prog: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each job parameter."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--memory",
        default="4g",
        help="JVM heap, unless spark-submit sets it (default: 4g)",
    )
    parser.add_argument(
        "--spark-log",
        metavar="LEVEL",
        help="level of Spark's own log (default: OFF on one machine)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of the result to print (default: 20)",
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    for name, job in jobs.items():
        parameters = inspect.signature(job).parameters
        description = inspect.getdoc(job)
        writes_output = "output_dir" in parameters
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in filter(_INPUT_FLAGS.__contains__, parameters):
            flag, flag_help = _INPUT_FLAGS[parameter]
            command.add_argument(flag, dest=parameter, required=True, help=flag_help)
        output_help = (
            "folder that the job writes to"
            if writes_output
            else "new Parquet folder for the result"
        )
        command.add_argument(
            "--output", dest="output_dir", required=writes_output, help=output_help
        )
        _add_options(command, job)
        command.set_defaults(job=job if writes_output else _with_parquet_output(job))
    return parser


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    args = vars(parser.parse_args(argv))
    job, master, memory, log_level, n_preview_rows = map(
        args.pop, ("job", "master", "memory", "spark_log", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("claimtally").setLevel(logging.INFO)
    try:
        spark = build_session(master, {"spark.driver.memory": memory})
        if log_level or is_local(spark):
            # Spark would otherwise log a stack trace for every failed task, even for an unreadable file.
            spark.sparkContext.setLogLevel(log_level or "OFF")
        result = job(spark, **args)
        if n_preview_rows:
            result.show(n_preview_rows)
    except ClaimtallyError as error:
        error_message = str(error)
    except PySparkException as error:
        if not (
            match := re.search(
                r"\[USER_RAISED_EXCEPTION] (.*?) SQLSTATE", str(error), re.DOTALL
            )
        ):
            raise
        error_message = match[1]
    else:
        return 0
    print("claimtally:", *error_message.split(), file=sys.stderr)
    return 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the ledger jobs."""
    jobs = {"report_on_downloads": report_on_downloads, **JOBS}
    return run(
        build_parser(
            jobs, "claimtally", "Consolidate and audit claims ledgers on Spark."
        ),
        argv,
    )
