"""Ingest each workbook that arrives in a landing folder exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.jobs.landing import WorkbookLanding
from tripledger.jobs.steps import StrayFiles
from tripledger.sources.folders import make_folder
from tripledger.sources.workbooks import parse_landing_paths, read_landed_files
from tripledger.streaming.following import StreamJob, read_file_source_logs


class LandingStream(StreamJob):
    """Streams XLSX files as they arrive at their `landing_path` under `inbox`.

    Spark reads a path only once, so each download needs a unique path and must be moved there
    atomically. Unexpected files are recorded in `strays`.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        batch_bytes: int | None = None,
    ):
        super().__init__(spark, folder, batch_bytes)
        self.inbox = inbox
        self.landing = WorkbookLanding(spark, folder)
        self.strays = StrayFiles(spark, folder)

    def source(self) -> DataFrame:
        make_folder(self.spark, f"{self.inbox}/landing")
        return read_landed_files(
            self.spark.readStream.options(**self.file_options), self.inbox
        )

    def take(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        logged_files = self._listed(micro_batch_id)
        self.strays.record(logged_files)
        # Spark emits no row for a zero-byte file left by an interrupted download.
        empty_files = logged_files.join(
            micro_batch_df, ["file_path", "part_no"], "left_anti"
        )
        self.landing.load(
            micro_batch_df.unionByName(empty_files).filter("stray_reason IS NULL"),
            micro_batch_id,
        )

    def _listed(self, micro_batch_id: int) -> DataFrame:
        """Return a micro-batch's files from the checkpoint log, avoiding a directory listing."""
        log_glob = f"{self.checkpoint()}/sources/0/{micro_batch_id}{{,.compact}}"
        entries = read_file_source_logs(self.spark, log_glob).filter(
            F.col("batchId") == micro_batch_id
        )
        return parse_landing_paths(entries.select("path", F.lit(b"").alias("content")))
