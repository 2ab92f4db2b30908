"""Tests that stream processing cost does not grow quadratically with backlog size."""

from tests.support.tables import read_records
from tests.support.work import recorded
from tripledger.plans import streams
from tripledger.streaming import following


def test_large_backlog_increases_batch_size_not_batch_count(
    spark, awkward, output, monkeypatch
):
    class BatchCaptureStream(following.SnapshotStream):
        def handle(self, batch_df, batch):
            batches.append(sorted(row.snapshot_id for row in batch_df.collect()))

    batches = []
    monkeypatch.setattr(following, "ROWS_PER_CORE", 1)
    BatchCaptureStream(spark, awkward, output).start().awaitTermination()
    expected_ids = sorted(
        record["snapshot_id"] for record in read_records(awkward, "snapshot_files")
    )
    assert [snapshot_id for batch in batches for snapshot_id in batch] == expected_ids
    assert 2 < len(batches) <= 8


def test_route_settings_are_not_broadcast_per_batch(spark, awkward):
    with recorded(spark) as metrics:
        streams.incremental_stream(spark, awkward)
    assert metrics.scans("route_settings") == 2
    assert not metrics.feeds("route_settings", "BroadcastExchange")
