"""Tests for the change feed, which shuffles row hashes once and full rows only around changes."""

from tests.support.tables import assert_rows_equal, read_records, run_sql
from tripledger.operators import history, locating
from tripledger.plans import snapshots, snapshots_sql


def test_change_feed_matches_sql_with_chunking_and_skewed_keys(
    spark, awkward, monkeypatch
):
    chunk_size = len(read_records(awkward, "snapshot_files")) // 2 + 1
    monkeypatch.setattr(locating, "BROADCAST_ROWS", chunk_size)
    monkeypatch.setattr(history, "CROWDED_ROWS", 5)
    expected = run_sql(awkward, snapshots_sql.SNAPSHOT_CHANGES)
    changes_df = snapshots.snapshot_changes(spark, awkward)
    assert_rows_equal(changes_df, expected.select(changes_df.columns).to_pylist())


def test_change_feed_matches_sql_with_auto_broadcast_disabled(outgrown, awkward):
    outgrown.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(awkward, snapshots_sql.SNAPSHOT_CHANGES)
    changes_df = snapshots.snapshot_changes(outgrown, awkward)
    assert_rows_equal(changes_df, expected.select(changes_df.columns).to_pylist())
