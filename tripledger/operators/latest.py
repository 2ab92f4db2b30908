"""Compute the latest state of each booking and merge it incrementally across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.bookings import has_booking_number
from tripledger.functions.text import clean
from tripledger.operators.cleaning import clean_cells
from tripledger.schemas import CELLS

# The key excludes the month because a booking keeps its number when it moves to another month.
STATE_KEY = ["branch_id", "booking_no"]

_LATEST_COLUMNS = [
    *(column for column in CELLS if column not in STATE_KEY),
    "file_month",
    "last_snapshot_id",
]


def get_latest_state(rows: DataFrame) -> DataFrame:
    """Return each booking's first row in its latest snapshot, along with its snapshot count.

    Rows without a booking number stay separate, keyed by their position in `unnumbered`, so that
    one scan and one shuffle produce both the state and the quarantined rows.
    """
    row_position = F.struct("snapshot_id", "row_no")
    keyed_rows = clean_cells(rows, ["booking_no"]).withColumns(
        {
            "last_snapshot_id": F.col("snapshot_id"),
            "unnumbered": F.when(~has_booking_number(), row_position),
        }
    )
    # A distinct count would shuffle every snapshot's values. The set holds only one ID per day.
    state = keyed_rows.groupBy(*STATE_KEY, "unnumbered").agg(
        F.max_by(
            F.struct(*_LATEST_COLUMNS), F.struct("snapshot_id", -F.col("row_no"))
        ).alias("latest"),
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.size(F.collect_set("snapshot_id")).cast("long").alias("snapshot_count"),
    )
    cleaned_cols = {
        column: clean(column) for column in CELLS if column not in STATE_KEY
    }
    return state.select("*", "latest.*").drop("latest").withColumns(cleaned_cols)


def merge_states(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the merged state of the bookings in `incoming`. The inputs must not share snapshots."""
    old = F.col("old")
    is_stored_newer = old["last_snapshot_id"] > F.col("last_snapshot_id")
    merged_cols = {
        name: F.when(is_stored_newer, old[name]).otherwise(F.col(name))
        for name in _LATEST_COLUMNS
    } | {
        "first_snapshot_id": F.least("first_snapshot_id", old["first_snapshot_id"]),
        "snapshot_count": F.col("snapshot_count")
        + F.coalesce(old["snapshot_count"], F.lit(0)),
    }
    stored_by_key = stored.select(*STATE_KEY, F.struct("*").alias("old"))
    return (
        incoming.join(stored_by_key, STATE_KEY, "left")
        .withColumns(merged_cols)
        .drop("old")
    )
