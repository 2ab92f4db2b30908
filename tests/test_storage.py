"""Tests for persisted tables and working directories."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from tests.support.faults import stopped_before
from tests.support.tables import assert_rows_equal, create_df
from tripledger.sources.folders import temporary_table, work_folder
from tripledger.sources.stored import BatchTable, KeyedTable

NAME_AMOUNT_SCHEMA = "name string, amount int"


def pairs(spark, **amounts):
    return create_df(
        spark,
        NAME_AMOUNT_SCHEMA,
        ({"name": name, "amount": n} for name, n in amounts.items()),
    )


def test_batch_append_is_atomic_and_idempotent(spark, output):
    table = BatchTable(spark, f"{output}/pairs", NAME_AMOUNT_SCHEMA)
    with stopped_before("pairs"):
        table.append(pairs(spark, lost=1), 0)
    assert_rows_equal(table.read(), [])

    table.append(pairs(spark, a=1), 0)
    table.append(pairs(spark, again=2), 0)
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(spark.read.parquet(table.path), [("a", 1, 0)])


def test_keyed_table_reads_only_latest_generation(spark, output):
    table = KeyedTable(spark, output, NAME_AMOUNT_SCHEMA, ["name"], generation_size=4)
    updates_by_batch = {0: {"a": 1, "b": 1}, 3: {"b": 2}, 9: {"c": 3}, 10: {"a": 4}}
    for batch_id, amounts in updates_by_batch.items():
        table.upsert(pairs(spark, **amounts), batch_id)
    assert_rows_equal(table.current(), [("a", 4), ("b", 2), ("c", 3)])
    partitions_read = {Path(file).parent.name for file in table.current().inputFiles()}
    assert partitions_read == {"batch=9", "batch=10"}
    assert table.obsolete_folders() == [f"{output}/batch=0", f"{output}/batch=3"]


def test_temporary_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with temporary_table(pairs(spark, a=1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_work_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(mock_spark, "test")
