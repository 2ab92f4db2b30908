"""Tests that archiving snapshots does not shuffle or sort the booking rows."""

from tests.support.work import recorded
from tripledger.plans import snapshots


def test_archive_does_not_shuffle_or_sort_booking_rows(outgrown, awkward):
    with recorded(outgrown) as metrics:
        snapshots.snapshot_archive(outgrown, awkward)
    assert metrics.scans("booking_rows") == 1
    assert not metrics.feeds("booking_rows", "Exchange") and not metrics.feeds(
        "booking_rows", "Sort"
    )
    assert outgrown.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
