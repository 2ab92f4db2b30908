"""Release each manifest for reporting once all the workbooks it references have arrived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.handover import FILE_KEY
from tripledger.operators.skew import skew_join
from tripledger.schemas import MANIFEST_KEY
from tripledger.sources.folders import temporary_table
from tripledger.sources.manifests import parse_manifests
from tripledger.sources.stored import BATCH, BatchTable, KeyedTable
from tripledger.streaming.following import TableStream

_MANIFEST_FIELDS = "manifest_id bigint, branch_id bigint"
_STATUS_FIELDS = (
    f"{_MANIFEST_FIELDS}, outcome string, entry_count int, arrived_count int, waiting_for string, "
    "awaited array<string>"
)
_FILE_FIELDS = "branch_id bigint, file_path string"
# Arrived files are partitioned by a hash of the branch ID, so lookups can prune partitions.
_BRANCH_BUCKETS = 16


def _bucket() -> Column:
    return F.pmod(F.hash("branch_id"), _BRANCH_BUCKETS).alias("bucket")


def _initial_status(manifest_files: DataFrame) -> DataFrame:
    return parse_manifests(manifest_files).select(
        *MANIFEST_KEY,
        F.when(F.col("defect").isNull(), "waiting")
        .otherwise("rejected")
        .alias("outcome"),
        F.size("entries").alias("entry_count"),
        F.col("entries.file_path").alias("awaited"),
    )


def _apply_file_arrivals(status: DataFrame, files: DataFrame) -> DataFrame:
    """Remove arrived files from each manifest's `awaited` paths and update its status."""
    entries = status.select(
        "*", F.posexplode_outer("awaited").alias("position", "file_path")
    )
    arrived_files = files.distinct().withColumn("is_there", F.lit(True))
    is_missing = F.col("file_path").isNotNull() & F.col("is_there").isNull()
    missing = F.sort_array(
        F.collect_set(F.when(is_missing, F.struct("position", "file_path")))
    )
    is_ready = (F.col("outcome") == "waiting") & (F.size("awaited") == 0)
    return (
        skew_join(entries, arrived_files, FILE_KEY, "left")
        .groupBy(*MANIFEST_KEY, "outcome", "entry_count")
        .agg(missing["file_path"].alias("awaited"))
        .withColumns(
            {
                "outcome": F.when(is_ready, "ready").otherwise(F.col("outcome")),
                "arrived_count": F.col("entry_count") - F.size("awaited"),
                "waiting_for": F.get("awaited", 0),
            }
        )
    )


class ArrivalStream(TableStream):
    """Track each manifest's `status` and append it to `released` exactly once when it is ready.

    An input record is a workbook if it has a `file_path`, and a manifest otherwise.
    """

    follows = ["manifest_files", "workbook_files"]
    fields = f"file_id bigint, manifest_id bigint, workbook_id bigint, {_FILE_FIELDS}"

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        folder: str,
        batch_rows: int | None = None,
    ):
        super().__init__(spark, tables, folder, batch_rows)
        self.status = KeyedTable(
            spark, f"{folder}/manifest_status", _STATUS_FIELDS, MANIFEST_KEY
        )
        self.released = BatchTable(spark, f"{folder}/released", _MANIFEST_FIELDS)
        self._files = BatchTable(
            spark, f"{folder}/arrived_files", f"{_FILE_FIELDS}, bucket int", ["bucket"]
        )

    def source(self) -> DataFrame:
        manifests, workbooks = map(self.follow, self.follows)
        combined = manifests.unionByName(workbooks, allowMissingColumns=True)
        return combined.withColumn("file_id", F.coalesce("manifest_id", "workbook_id"))

    def handle(self, records: DataFrame, batch_id: int) -> None:
        if self.status.has(batch_id):
            return
        files = records.filter("file_path IS NOT NULL").select(*FILE_KEY, _bucket())
        self._files.append(files, batch_id)
        new_status = _initial_status(
            self.fetch("manifest_files", records, "manifest_id")
        )
        # Every batch rewrites all waiting manifests, so only the previous batch needs to be read.
        waiting = self.status.read(self.status.batches()[-1:]).filter(
            "outcome = 'waiting'"
        )
        pending = new_status.unionByName(waiting.select(*new_status.columns))
        arrived = files.unionByName(
            self._earlier_files(_apply_file_arrivals(new_status, files))
        )
        with temporary_table(_apply_file_arrivals(pending, arrived)) as status:
            self.released.append(status.filter("outcome = 'ready'"), batch_id)
            self.status.upsert(status, batch_id)

    def _earlier_files(self, new_status: DataFrame) -> DataFrame:
        """Read arrived files in the buckets of new manifests still waiting (usually none)."""
        buckets = (
            new_status.filter("outcome = 'waiting'")
            .select(_bucket())
            .distinct()
            .collect()
        )
        return self._files.read_partitions([bucket for (bucket,) in buckets]).drop(
            BATCH
        )
