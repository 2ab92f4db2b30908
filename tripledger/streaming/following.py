"""Base classes for streaming jobs that process input tables incrementally, in batches.

Spark's file source discovers new files in a table. A job reads only ids and other small columns
from them and appends unseen records to its `accepted` table, one batch at a time. It then looks up
any other data by id, so the input is never copied. All writes are tagged with the batch id, and a
batch that was accepted but not completed is replayed.

These streams do not use watermarks, because late data must never be dropped.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.operators.catalog import split_catalog, id_range_filter
from tripledger.operators.skew import skew_join
from tripledger.schemas import TABLE_SCHEMAS
from tripledger.sources.folders import list_child_names, glob_paths, temporary_table
from tripledger.sources.stored import RangeClusteredTable
from tripledger.sources.tables import read_table

# Batch size scales with the cluster: target rows or input file bytes per core.
ROWS_PER_CORE = 250_000
BYTES_PER_CORE = 64 << 20
# Each batch may scan the input table and the job state. Cap the batch count and use larger batches
# for a large backlog, otherwise the cost would be quadratic in the backlog size.
MAX_BATCHES = 8


def read_file_source_logs(spark: SparkSession, logs: str) -> DataFrame:
    """Read each file's `path`, modification `timestamp` and `batchId` from file source logs."""
    entries = (
        spark.read.schema("path string, timestamp bigint, batchId bigint")
        .json(logs)
        .dropna()
    )
    return entries.withColumn(
        "path", F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its output and checkpoint under `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, batch_bytes: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.cores = spark.sparkContext.defaultParallelism
        self.file_options = {
            "recursiveFileLookup": "true",
            # By default Spark ignores a file that is a week older than the newest one it has seen.
            "maxFileAge": "36500d",
            "maxBytesPerTrigger": batch_bytes or BYTES_PER_CORE * self.cores,
        }

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming source DataFrame."""

    @abstractmethod
    def take(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        """Process one micro-batch and write its results. Spark replays it after a failure."""

    def checkpoint(self) -> str:
        """Return the checkpoint location, where Spark tracks the files it has read."""
        return f"{self.folder}/checkpoint"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        `every` is the trigger interval, such as "1 minute". If omitted, the query processes all
        available data and stops.
        """
        writer = self.source().writeStream.foreachBatch(self.take)
        with_trigger = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return with_trigger.option("checkpointLocation", self.checkpoint()).start()


class TableStream(StreamJob):
    """Base class for a job that streams the tables listed in `follows` from the `tables` folder.

    `source` returns records with the schema `fields`, whose first column is the sort key. Identical
    records are deduplicated across batches. `batch_rows` sets a fixed batch size, with no cap on
    the number of batches.
    """

    follows: Sequence[str]
    fields: str

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        folder: str,
        batch_rows: int | None = None,
    ):
        super().__init__(spark, folder)
        self.tables = tables
        self.batch_rows = batch_rows
        self.accepted = RangeClusteredTable(spark, f"{folder}/accepted", self.fields)

    @abstractmethod
    def handle(self, records: DataFrame, batch_id: int) -> None:
        """Process an accepted batch and write its results. Must be idempotent."""

    def source(self) -> DataFrame:
        return self.follow(self.follows[0])

    def volume(self, records: DataFrame) -> DataFrame:
        """Return the data rows that `records` represent, used to size the batches."""
        return records

    def follow(self, table_name: str) -> DataFrame:
        """Read a table as a stream. The glob matches either a directory or a single file."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
            **self.file_options
        )
        df = reader.parquet(f"{self.tables}/{table_name}.{{parquet}}")
        return df.select(
            [column for column in self.accepted.columns if column in df.columns]
        )

    def fetch(self, table_name: str, records: DataFrame, key: str) -> DataFrame:
        """Return the table rows matching `records` on `key`, pruning the scan to their id range."""
        in_range = read_table(self.spark, self.tables, table_name).filter(
            id_range_filter(records, key)
        )
        return skew_join(in_range, records, [key], "left_semi")

    def checkpoint(self) -> str:
        """Return the checkpoint location, which is reused while the input stays append-only.

        Spark never reads a path twice. If a previously read file has been modified or deleted,
        roll over to a new checkpoint so that the tables are reread in full.
        """
        root = f"{self.folder}/checkpoints"
        version = max(
            map(int, filter(str.isdigit, list_child_names(self.spark, root))), default=0
        )
        is_outdated = self._has_changed_files(f"{root}/{version}/sources/*/[0-9]*")
        return f"{root}/{version + 1 if is_outdated else version}"

    def _has_changed_files(self, logs: str) -> bool:
        if not glob_paths(self.spark, logs):
            return False
        paths = [f"{self.tables}/{table_name}.parquet" for table_name in self.follows]
        listing = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        current_files = listing.select("path", F.unix_millis("modificationTime"))
        # Normalize URIs without a host: the log uses three slashes, while the listing uses one.
        path = F.replace("path", F.lit(":///"), F.lit(":/"))
        logged_files = read_file_source_logs(self.spark, logs).select(path, "timestamp")
        return not logged_files.subtract(current_files).isEmpty()

    def start(self, every: str | None = None) -> StreamingQuery:
        for batch_id in self.accepted.batches()[-1:]:
            self.handle(self.accepted.read([batch_id]), batch_id)
        return super().start(every)

    def _batches_for(self, row_count: int) -> int:
        if self.batch_rows:
            return math.ceil(row_count / self.batch_rows)
        return min(math.ceil(row_count / (ROWS_PER_CORE * self.cores)), MAX_BATCHES)

    def take(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        records = micro_batch_df.select(self.accepted.columns)
        with temporary_table(
            records.subtract(self.accepted.read_near(records))
        ) as new_records:
            if new_records.isEmpty():
                return
            sizing_df = self.volume(new_records)
            # Split the initial backlog into at least two batches so partial results appear early.
            num_batches = max(
                self._batches_for(sizing_df.count()), 1 if micro_batch_id else 2
            )
            for batch_df in split_catalog(
                new_records, num_batches, self.accepted.order, sizing_df
            ):
                batch_id = self.accepted.next_batch()
                self.accepted.append(batch_df, batch_id)
                self.handle(self.accepted.read([batch_id]), batch_id)


class SnapshotStream(TableStream):
    """Streams the snapshot catalog. A snapshot's rows must be written before its catalog entry."""

    follows = ["snapshot_files"]
    fields = TABLE_SCHEMAS["snapshot_files"]

    def volume(self, records: DataFrame) -> DataFrame:
        return self.rows_of(records)

    def rows_of(self, snapshots: DataFrame) -> DataFrame:
        """Return the booking rows for the given snapshots."""
        return self.fetch("booking_rows", snapshots, "snapshot_id")
