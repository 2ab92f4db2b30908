"""Tests for column functions and DataFrame cleaning."""

import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.tables import assert_rows_equal, create_df
from tripledger.functions import periods
from tripledger.functions.text import WHITESPACE, clean, clean_fast
from tripledger.operators.cleaning import (
    find_missing_headers,
    conform_columns,
    require_columns,
    trim_headers,
)
from tripledger.operators.extracts import plan_tasks
from tripledger.schemas import CELLS, MIRROR_CELLS

CHARACTERS = st.sampled_from(WHITESPACE + "!~") | st.characters(codec="utf-8")


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression on a `value` column holding the given values and collect the results."""
    df = create_df(spark, f"value {data_type}", ({"value": value} for value in values))
    return [result for (result,) in df.select(expression).collect()]


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.none() | st.text(CHARACTERS)))
def test_clean_and_clean_fast_match_python_strip(spark, samples):
    texts = [
        *samples,
        *(f"x{space}" for space in WHITESPACE),
        *(f"{space}x" for space in WHITESPACE),
    ]
    variants = F.array(clean("value"), clean_fast("value"), clean(clean("value")))
    assert evaluate(spark, variants, "string", texts) == [
        [(text or "").strip()] * 3 for text in texts
    ]


def test_first_of_month_also_extracts_previous_month(spark):
    run_dates = [date(2024, 2, 29), date(2024, 4, 1), date(2025, 1, 1)]
    tasks_df = plan_tasks(
        create_df(spark, "run_date date", ({"run_date": day} for day in run_dates))
    )
    label = periods.report_label("from_date", "run_date")
    assert_rows_equal(
        tasks_df.select("task_no", "to_date", "fiscal_year", "task_label", label),
        [
            (
                1,
                date(2024, 2, 29),
                "2023-2024",
                "CURRENT MONTH (February 2024)",
                "29-Feb-2024",
            ),
            (
                1,
                date(2024, 3, 31),
                "2023-2024",
                "PREVIOUS MONTH (March 2024)",
                "Mar-2024",
            ),
            (
                2,
                date(2024, 4, 30),
                "2024-2025",
                "CURRENT MONTH (April 2024)",
                "Apr-2024",
            ),
            (
                1,
                date(2024, 12, 31),
                "2024-2025",
                "PREVIOUS MONTH (December 2024)",
                "Dec-2024",
            ),
            (
                2,
                date(2025, 1, 31),
                "2024-2025",
                "CURRENT MONTH (January 2025)",
                "Jan-2025",
            ),
        ],
    )


def test_report_label_uses_file_month_outside_run_month(spark):
    label = periods.report_label("value", F.lit(date(2024, 3, 4)))
    months = [date(2024, 3, 1), date(2023, 3, 1), date(2024, 4, 1)]
    assert evaluate(spark, label, "date", months) == [
        "04-Mar-2024",
        "Mar-2023",
        "Apr-2024",
    ]


def test_resolve_file_date(spark):
    today = date(2024, 5, 14)
    expected = {None: today, "": today, "2024-2-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [" ", "2023-02-29", "0000-01-01", "2024-02-29 09:00", "2024"]
    )
    resolved_date = periods.resolve_file_date(F.col("value"), F.lit(today))
    assert evaluate(spark, resolved_date, "string", expected) == list(expected.values())


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    midnight = F.lit("2024-03-10").cast("timestamp_ntz")
    timestamp = F.col("value")
    expression = F.struct(
        periods.format_local_timestamp(timestamp),
        periods.seconds_between(midnight, timestamp),
    )
    (result,) = evaluate(
        spark, expression, "timestamp_ntz", [datetime(2024, 3, 10, 2, 30, 0, 500_000)]
    )
    assert tuple(result) == ("2024-03-10 02:30:00", 9000.5)


@pytest.fixture
def downloaded(spark):
    df = spark.sql("SELECT 7, 'second', 'Acme', 'lower case', 'kept'")
    return trim_headers(
        df.toDF(" BookingNo\t", "BookingNo", "Corporate", "status", "Cab No.")
    )


def test_conform_columns_maps_headers_and_adds_missing_columns(downloaded):
    (row,) = conform_columns(downloaded).collect()
    mapped_values = {"booking_no": "7", "corporate": "Acme"}
    extra_values = {"extra_status": "lower case", "Cab No.": "kept"}
    assert row.asDict() == dict.fromkeys(CELLS, "") | mapped_values | extra_values
    assert len(find_missing_headers(downloaded)) == 15


def test_require_columns_lists_missing_columns_in_order(downloaded):
    assert require_columns(downloaded, ["corporate"]) is downloaded
    with pytest.raises(ValueError, match="CabRequiredOn, Status, Hub, Run$"):
        require_columns(downloaded, MIRROR_CELLS)
