"""Append-only Parquet tables that persist across job runs.

A table is a folder of numbered batches, `batch=<n>/`. Each batch is written to a hidden staging
folder and committed atomically by a rename; nothing is ever overwritten or deleted. Like a
streaming checkpoint, this requires a single writer and a file system with atomic renames.
"""

import contextlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.operators.skew import skew_join
from tripledger.sources.folders import (
    list_child_names,
    exists,
    make_folder,
    glob_paths,
    publish_folder,
)

BATCH = "batch"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


@contextlib.contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    Sorting wide rows spills to disk. Spark still sorts the remaining rows once a task reaches
    `_OPEN_FILES` output partitions. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def _list_batch_numbers(spark: SparkSession, path: str) -> list[int]:
    name_parts = (name.partition("=") for name in list_child_names(spark, path))
    return sorted(int(number) for column, _, number in name_parts if column == BATCH)


class BatchTable:
    """An append-only table of numbered batches. Appends are idempotent per batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return _list_batch_numbers(self.spark, self.path)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return exists(self.spark, self._folder(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows as a batch in the table's schema. Do nothing if the batch exists."""
        if self.has(batch_id):
            return
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        rows.to(StructType.fromDDL(self.schema)).write.parquet(
            staging_path, partitionBy=self.partition_by
        )
        publish_folder(self.spark, staging_path, self._folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        return self._scan([self._folder(batch_id) for batch_id in selected_ids]).drop(
            BATCH
        )

    def read_partitions(self, values: Sequence[date | int]) -> DataFrame:
        """Read the given partitions with a `batch` column, listing only those partitions' files."""
        return self.read_slices([("*", value) for value in values])

    def read_slices(self, slices: Sequence[tuple[int | str, date | int]]) -> DataFrame:
        """Like `read_partitions`, but for (batch ID, partition value) pairs."""
        (column,) = self.partition_by
        patterns = (
            f"{self._folder(batch_id)}/{column}={value}" for batch_id, value in slices
        )
        return self._scan(
            [path for p in patterns for path in glob_paths(self.spark, p)]
        )

    def read_months(self, months: Sequence[date]) -> DataFrame:
        """Read the given months from a table partitioned by month."""
        return self.read_partitions(months).drop(BATCH)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {BATCH} bigint"
        if not folders:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{BATCH}={batch_id}"


class RangeClusteredTable(BatchTable):
    """A table whose batches each cover a narrow range of the first column, e.g. increasing IDs."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self.columns = StructType.fromDDL(schema).names
        self.order = self.columns[0]
        self._spans: dict[int, tuple] = {}

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the batches whose min/max range overlaps that of `rows`. Batch ranges are cached."""
        min_max = F.min(self.order), F.max(self.order)
        if uncached_ids := [
            batch_id for batch_id in self.batches() if batch_id not in self._spans
        ]:
            stats = (
                self._scan(list(map(self._folder, uncached_ids)))
                .groupBy(BATCH)
                .agg(*min_max)
            )
            self._spans |= dict.fromkeys(uncached_ids, (None, None))
            self._spans |= {
                batch_id: (start, end) for batch_id, start, end in stats.collect()
            }
        low, high = rows.agg(*min_max).first() if self._spans else (None, None)
        ranges = (
            (batch_id, bounds)
            for batch_id, bounds in self._spans.items()
            if None not in (low, *bounds)
        )
        return self.read(
            [
                batch_id
                for batch_id, (start, end) in ranges
                if start <= high and low <= end
            ]
        )


def save_version(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a fully recomputed result as the table's next batch and read it back."""
    table = BatchTable(rows.sparkSession, path, rows.schema.toDDL(), partition_by)
    batch_id = table.next_batch()
    table.append(rows, batch_id)
    return table.read([batch_id]).select(*rows.columns)


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Like `save_version`, but for files created by `write`. Return the published folder."""
    staging_path = f"{path}/_draft-{uuid.uuid4().hex}"
    make_folder(spark, staging_path)
    write(staging_path)
    version_path = (
        f"{path}/{BATCH}={max(_list_batch_numbers(spark, path), default=-1) + 1}"
    )
    publish_folder(spark, staging_path, version_path)
    return version_path


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that `save_version` wrote to the path."""
    batch_ids = _list_batch_numbers(spark, path)
    if not batch_ids:
        raise FileNotFoundError(f"nothing is stored at {path}")
    return spark.read.parquet(f"{path}/{BATCH}={batch_ids[-1]}")


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key, updated by upserts.

    A batch holds only the upserted rows. Batch IDs are grouped into generations of
    `generation_size`, and the first batch of each is a full snapshot, so a reader never merges
    more than one generation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        generation_size: int = 16,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self.generation_size = generation_size

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = self._last_generation()
        if len(batch_ids) < 2:
            return self.read(batch_ids)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(BATCH))
        )
        versions = self._scan([self._folder(batch_id) for batch_id in batch_ids])
        return (
            versions.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", BATCH)
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows as the given batch (default: the next). Keys must be unique and non-null."""
        batch_ids = self.batches()
        batch_id = self.next_batch() if batch_id is None else batch_id
        if (
            batch_ids
            and batch_id // self.generation_size > batch_ids[-1] // self.generation_size
        ):
            unchanged = self.current().join(rows, self.key, "left_anti")
            rows = unchanged.unionByName(rows.select(*unchanged.columns))
        self.append(rows, batch_id)

    def obsolete_folders(self) -> list[str]:
        """List the folders that `current` no longer reads. Keep the folders when deleting files."""
        active_ids = self._last_generation()
        return [
            self._folder(batch_id)
            for batch_id in self.batches()
            if batch_id not in active_ids
        ]

    def _last_generation(self) -> list[int]:
        batch_ids = self.batches()
        generation = max(batch_ids, default=0) // self.generation_size
        return [
            batch_id
            for batch_id in batch_ids
            if batch_id // self.generation_size == generation
        ]


class GroupedTable:
    """A table that is overwritten one whole group at a time. A group's replacement may be empty.

    Each write stores its rows in `version=<id>/` folders and then logs the groups it replaces.
    Readers see the old rows until that log entry is committed, so a failed write has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group_schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.rows_path = f"{path}/rows"
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._log = KeyedTable(
            spark, f"{path}/groups", f"{group_schema}, version string", key
        )

    def replace(
        self, groups: DataFrame, rows: DataFrame, *more_rows: DataFrame
    ) -> None:
        """Overwrite `groups` with `rows`, leaving all other groups unchanged.

        Multiple DataFrames are written sequentially and committed together.
        """
        batch_id = self._log.next_batch()
        version = F.lit(f"{batch_id:012d}-{uuid.uuid4().hex}")
        for df in (rows, *more_rows):
            df.to(StructType.fromDDL(self.schema)).withColumn(
                "version", version
            ).write.parquet(
                self.rows_path,
                mode="append",
                partitionBy=[*self.partition_by, "version"],
            )
        self._log.upsert(groups.withColumn("version", version), batch_id)

    def groups(self) -> DataFrame:
        """Return the latest record for each group."""
        return self._log.current().drop("version")

    def read(self) -> DataFrame:
        """Read the current rows. Only partially superseded versions require a join."""
        entries = self._entries()
        versions = entries.groupBy("version").agg(
            F.bool_or("is_live").alias("is_live"),
            F.bool_and("is_live").alias("is_whole"),
        )
        live = versions.filter("is_live").collect()  # At most one row per write
        if not live:
            return empty_table(self.spark, self.schema)
        rows = self.spark.read.schema(f"{self.schema}, version string").parquet(
            self.rows_path
        )
        current = rows.filter(
            F.col("version").isin([row.version for row in live if row.is_whole])
        )
        if partly_replaced := [row.version for row in live if not row.is_whole]:
            candidates = rows.filter(F.col("version").isin(partly_replaced))
            live_rows = skew_join(
                candidates,
                entries.filter("is_live"),
                [*self.key, "version"],
                "left_semi",
            )
            current = current.unionByName(live_rows)
        return current.to(StructType.fromDDL(self.schema))

    def obsolete_folders(self) -> list[str]:
        """List the folders that `read` no longer uses. Only valid while no write is in progress."""
        live = self._entries().filter("is_live").select("version").distinct().collect()
        suffixes = tuple(f"/version={row.version}" for row in live)
        pattern = "/".join(
            [self.rows_path, *("*" for _ in self.partition_by), "version=*"]
        )
        return [
            path
            for path in glob_paths(self.spark, pattern)
            if not path.endswith(suffixes)
        ]

    def _entries(self) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*self.key))
        return self._log.read().withColumn(
            "is_live", F.col("version") == latest_version
        )
