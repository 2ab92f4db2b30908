"""CLI that exposes each registered query as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, time
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tripledger.jobs.daily import (
    export_stored_ledger,
    read_exported_numbers,
    run_reporting,
)
from tripledger.jobs.extract import DEFAULT_RUN_TIME, ExtractRun
from tripledger.jobs.folder_reports import FolderReportJob
from tripledger.plans.inputs import Inputs
from tripledger.plans.registry import QUERIES
from tripledger.session import build_session
from tripledger.sources.ledger_csv import parse_ledgers, read_ledger_files
from tripledger.streaming.landing import LandingStream

# A scheduled job must not silently run for a default date or lose its ledger state.
_ALWAYS_REQUIRED = ("run_date", "first_date", "last_date", "output")
_PARSERS = {date: date.fromisoformat, time: time.fromisoformat, int: int, float: float}
_HELP = {
    "tables": "the folder of the input tables",
    "output": "the folder in which the job keeps its files and state",
    "files": "a folder with files like <branch_id>/Mar-2024/<name>.csv",
    "inbox": "the folder in which the files arrive",
    "branch_id": "the branch whose files these are, unless each has a folder named by its id",
    "run_date": "the day to run for, like 2024-04-01",
    "first_date": "the first day to run for",
    "last_date": "the last day to run for",
    "rewrite_month": "file the snapshots of this day's month again",
    "proposed": "a Parquet table of whole rule lists: list_name, entry, valid_from, valid_to",
    "all_workbooks": "also write the workbooks that no mail attaches",
    "every": "keep looking for new input this often, e.g. '1 minute'",
}


def daily_report_run(
    spark: SparkSession,
    tables: str,
    output: str,
    run_date: date,
    run_time: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run only the reporting step, on the files `daily_extract_run` wrote to the output folder."""
    inputs = Inputs(spark, tables)
    run = ExtractRun(spark, output, run_date, run_time)
    return run_reporting(
        run, inputs.ledger, inputs.rules, inputs.table("route_settings")
    )


def read_csv_ledgers(spark: SparkSession, files: str) -> DataFrame:
    """Parse a folder of monthly CSV ledgers into the `ledger_keys` table that seeds the jobs."""
    return parse_ledgers(read_ledger_files(spark, files))


def export_csv_ledgers(spark: SparkSession, output: str) -> DataFrame:
    """Export the ledger stored in the daily job's output folder as monthly CSV files."""
    export_stored_ledger(spark, output)
    return read_exported_numbers(spark, output)


def report_from_folder(
    spark: SparkSession,
    tables: str,
    inbox: str,
    output: str,
    branch_id: int | None = None,
) -> DataFrame:
    """Build reports from a folder of manifests, workbooks and CSV ledgers; list the workbooks."""
    inputs = Inputs(spark, tables)
    job = FolderReportJob(spark, output, inputs.rules, inputs.table("route_settings"))
    return job.run(inbox, branch_id)


def land_workbooks(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest each workbook that arrives in a folder exactly once, and quarantine invalid ones."""
    job = LandingStream(spark, inbox, output)
    job.start(every).awaitTermination()
    return job.landing.summary()


COMMANDS: dict[str, Callable[..., DataFrame]] = QUERIES | {
    "daily_report_run": daily_report_run,
    "read_csv_ledgers": read_csv_ledgers,
    "export_csv_ledgers": export_csv_ledgers,
    "report_from_folder": report_from_folder,
    "land_workbooks": land_workbooks,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = _HELP.get(parameter.name)
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true", help=help_text)
        return
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    parser.add_argument(
        option,
        type=_PARSERS.get(param_type, str),
        required=parameter.default is parameter.empty
        or parameter.name in _ALWAYS_REQUIRED,
        default=parameter.default,
        help=help_text or "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="tripledger", description="Reports on cab bookings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in sorted(COMMANDS.items()):
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
    return parser


class _ErrorCountHandler(logging.Handler):
    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the parsed command, and save or show its result.

    Returns the exit code: 1 if the job logged a failed branch or manifest and continued, else 0.
    """
    command = COMMANDS[args.command]
    error_handler = _ErrorCountHandler()
    logger = logging.getLogger("tripledger")
    params = inspect.signature(command).parameters
    logger.addHandler(error_handler)
    try:
        result = command(
            spark, **{key: value for key, value in vars(args).items() if key in params}
        )
    finally:
        logger.removeHandler(error_handler)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
    return 1 if error_handler.count else 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    with build_session(args.cores) as spark:
        return run_command(spark, args)
