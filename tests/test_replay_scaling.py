"""Scaling tests for snapshot replay, which shuffles little more than the new rows."""

from pyspark.sql import functions as F
from tests.support.tables import assert_rows_equal, read_records, run_sql
from tripledger.operators import locating
from tripledger.operators.screening import bloom_prefilter
from tripledger.plans import runs, runs_sql


def test_chunked_bloom_prefilter_has_no_false_negatives_or_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(locating, "BROADCAST_ROWS", 8)
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    candidate_ids = [
        row.id
        for row in bloom_prefilter(df, keys_df, ["id"], F.col("id") < 10).collect()
    ]
    assert {*range(10), *range(0, 20_000, 20)} <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) < 2_500


def test_chunked_replay_matches_reference_sql(spark, awkward, monkeypatch):
    chunk_size = len(read_records(awkward, "snapshot_files")) // 2 + 1
    monkeypatch.setattr(locating, "BROADCAST_ROWS", chunk_size)
    expected = run_sql(awkward, runs_sql.SNAPSHOT_REPLAY)
    reported_df = runs.snapshot_replay(spark, awkward)
    assert_rows_equal(reported_df, expected.select(reported_df.columns).to_pylist())
