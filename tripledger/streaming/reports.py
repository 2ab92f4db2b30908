"""Generate reports as snapshots arrive, sharing persisted state with the batch job."""

from pyspark.sql import DataFrame

from tripledger.jobs.reporting import ReportJob
from tripledger.sources.tables import read_table
from tripledger.streaming.following import SnapshotStream


class ReportStream(SnapshotStream):
    """Runs a report job on new snapshots, which should arrive in order within each month.

    Streaming deduplication is not suitable here: rows that share a booking number within a snapshot
    must all be reported, and rows without a booking number must be reported every time.
    """

    def __init__(self, job: ReportJob, tables: str, batch_rows: int | None = None):
        super().__init__(job.spark, tables, job.folder, batch_rows)
        self.job = job

    def handle(self, records: DataFrame, batch_id: int) -> None:
        # The job tracks processed snapshots, so it does not need the batch id to detect a replay.
        self.job.process(records, read_table(self.spark, self.tables, "booking_rows"))
