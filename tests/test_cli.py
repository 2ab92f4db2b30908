"""Tests for the command-line interface."""

from datetime import date, time
from pathlib import Path

import pytest

from tests.support.tables import assert_rows_equal
from tripledger.cli import COMMANDS, build_parser, read_csv_ledgers, run_command


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_parameters_become_typed_options():
    arguments = "daily_booking_run --tables in --output out --run-date 2024-06-01 --run-time 18:30"
    options = build_parser().parse_args(arguments.split())
    assert (options.run_date, options.run_time) == (date(2024, 6, 1), time(18, 30))
    arguments = "incremental_stream --tables in --output out --all-workbooks"
    assert build_parser().parse_args(arguments.split()).all_workbooks is True
    arguments = "snapshot_archive --tables in --output out --rewrite-month 2024-05-01"
    assert build_parser().parse_args(arguments.split()).rewrite_month == date(
        2024, 5, 1
    )


def test_daily_run_requires_output_and_run_date(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["daily_booking_run", "--tables", "in"])
    assert "required: --output, --run-date" in capsys.readouterr().err


def test_save_option_writes_result_as_parquet(spark, awkward, output):
    arguments = [
        "top_corporates_per_hub",
        "--tables",
        awkward,
        "--places",
        "1",
        "--save",
        output,
    ]
    assert run_command(spark, build_parser().parse_args(arguments)) == 0
    assert {row.place for row in spark.read.parquet(output).collect()} == {1}


def test_read_csv_ledgers_parses_branch_and_month_and_rejects_invalid_paths(
    spark, tmp_path
):
    def write_ledger(path):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("BookingNo\n007\n")

    write_ledger("7/May-2024/numbers.csv")
    assert_rows_equal(
        read_csv_ledgers(spark, str(tmp_path)), [(7, date(2024, 5, 1), "007")]
    )
    write_ledger("7/old/numbers.csv")
    with pytest.raises(Exception, match="no branch and month in the path .*7/old"):
        read_csv_ledgers(spark, str(tmp_path)).collect()


def test_report_requires_download_and_failed_branch_sets_exit_code(
    spark, awkward, output, caplog
):
    def run(command):
        arguments = [
            command,
            "--tables",
            awkward,
            "--output",
            output,
            "--run-date",
            "2024-03-05",
        ]
        return run_command(spark, build_parser().parse_args(arguments))

    with pytest.raises(FileNotFoundError, match="no finished download"):
        run("daily_report_run")

    landing_dir = Path(output, "landing/20240305090000")
    landing_dir.mkdir(parents=True)
    (landing_dir / "2").write_text("a file where the branch's folder should be")
    assert run("daily_extract_run") == 1
    assert "{'branch_id': 2, 'failed_tasks': '1'}" in caplog.text
