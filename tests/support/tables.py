"""Helpers for creating small test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tripledger.operators.rules import Rules
from tripledger.schemas import TABLE_SCHEMAS
from tripledger.session import build_session

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_UNUSED_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


def start_session(checkpoint_dir):
    settings = {
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": checkpoint_dir,
        # This zone has a DST gap on 2024-03-10, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        # Some tests read the event log to check executed plans and row distribution across tasks.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": checkpoint_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_UNUSED_EVENTS),
        "spark.sql.maxMetadataStringLength": "500",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session(local_cores=4, extra_settings=settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_arrow_table(schema, records):
    """Build an Arrow table from dicts and a DDL schema or table name. Missing columns are null."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    return pa.Table.from_pylist(
        records, pa.schema([(n, ARROW_TYPES[t]) for n, t in fields])
    )


def create_df(spark, schema, records):
    table = create_arrow_table(schema, list(records))
    return spark.createDataFrame(table, TABLE_SCHEMAS.get(schema, schema))


def create_rules(spark, denied=(), key_accounts=(), agents=()):
    return Rules(
        create_df(spark, "denied_corporates", [{"corporate": name} for name in denied]),
        create_df(
            spark, "key_accounts", [{"corporate": name} for name in key_accounts]
        ),
        create_df(spark, "allowed_agents", [{"booking_by": name} for name in agents]),
    )


def write_tables(folder, records_by_table):
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        table = create_arrow_table(name, records_by_table.get(name, []))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_records(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def to_multiset(rows):
    """Return a multiset of row tuples, rounding floats so results compare equal across engines."""
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in values
    )


def assert_rows_equal(actual_df, expected_rows):
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    actual = to_multiset(actual_df.collect())
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
