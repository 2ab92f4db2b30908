"""Date, time and period label expressions, independent of the clock and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_YEAR_FIRST_MONTH = 4

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, e.g. Mar-2024."""
    return F.date_format(date_col, "MMM-yyyy")


def is_current_month(file_date: Column | str, run_date: Column | str) -> Column:
    """Return whether the file date and the run date are in the same month."""
    return month_start(file_date) == month_start(run_date)


def is_close_out(file_month: Column | str, run_date: Column | str) -> Column:
    """Return whether a file is its month's final extract, taken on the 1st of the next month."""
    return F.datediff(run_date, F.last_day(file_month)) == 1


def report_label(file_month: Column | str, run_date: Column | str) -> Column:
    """Format the run date as a report label, e.g. 04-Mar-2024.

    Uses the file's month label instead if the run is on the 1st or the file is for another month.
    """
    is_daily = is_current_month(file_month, run_date) & (F.dayofmonth(run_date) != 1)
    daily_label = F.date_format(run_date, "dd-MMM-yyyy")
    return F.when(is_daily, daily_label).otherwise(month_label(file_month))


def fiscal_year(date_col: Column | str) -> Column:
    """Return the April-to-March fiscal year of a date, e.g. 2023-2024."""
    start_year = F.year(F.add_months(date_col, 1 - FISCAL_YEAR_FIRST_MONTH))
    return F.concat(
        start_year.cast("string"), F.lit("-"), (start_year + 1).cast("string")
    )


def first_extract_month(run_date: Column | str) -> Column:
    """Return the start of the earliest month that a run extracts.

    This is the previous day's month, so a run on the 1st closes out the previous month.
    """
    return month_start(F.date_sub(run_date, 1))


def extract_months(run_date: Column | str) -> Column:
    """Return the start dates of the one or two months that a run extracts, in ascending order."""
    return F.array_distinct(
        F.array(first_extract_month(run_date), month_start(run_date))
    )


def extract_file_name(month: Column | str) -> Column:
    """Build the file name of a month's extract."""
    return F.format_string(
        "Bookings_Data_%s_(Complete %s).xlsx",
        F.date_format(month, "MMMM_yyyy"),
        F.date_format(month, "MMMM yyyy"),
    )


def extract_label(month: Column | str, run_date: Column | str) -> Column:
    """The name of a download task, like CURRENT MONTH (April 2024)."""
    prefix = F.when(is_current_month(month, run_date), "CURRENT").otherwise("PREVIOUS")
    return F.format_string("%s MONTH (%s)", prefix, F.date_format(month, "MMMM yyyy"))


def resolve_file_date(text: Column, run_date: Column) -> Column:
    """Parse a year-month-day string. Returns the run date for null or '', and null if invalid."""
    is_well_formed = text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}\z")
    is_missing = text.isNull() | (text == "")
    return F.when(is_missing, run_date).when(is_well_formed, text.try_cast("date"))


def parse_cell_date(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss or dd/MM/yyyy HH:mm as a date. Returns null for anything else."""
    year_first = (
        rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_PATTERN}:[0-5][0-9]\z"
    )
    day_first = rf"\A([0-9]{{2}})/([0-9]{{2}})/({_YEAR_PATTERN}) {_TIME_PATTERN}\z"
    return (
        F.when(text.rlike(year_first), F.substring(text, 1, 10))
        .when(text.rlike(day_first), F.regexp_replace(text, day_first, "$3-$2-$1"))
        .try_cast("date")
    )


def format_local_timestamp(timestamp: Column) -> Column:
    """Format a local timestamp as yyyy-MM-dd HH:mm:ss.

    Avoids `date_format`, which shifts times that the session time zone skips, as in a DST gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two local timestamps, including fractions."""
    return (end - start).cast("decimal(18, 6)")
