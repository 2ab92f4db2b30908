"""Keep each branch's mirror up to date as snapshots are added to the catalog, in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.periods import is_current_month
from tripledger.jobs.mirror import Mirror
from tripledger.operators.catalog import id_range_filter
from tripledger.operators.cleaning import clean_cells
from tripledger.operators.skew import skew_join
from tripledger.schemas import MIRROR_CELLS, TABLE_SCHEMAS
from tripledger.sources.folders import temporary_table
from tripledger.sources.tables import read_table
from tripledger.streaming.following import TableStream


class MirrorStream(TableStream):
    """Streams the snapshot catalog and loads rows only for each branch's latest snapshot."""

    follows = ["snapshot_files"]
    fields = TABLE_SCHEMAS["snapshot_files"]

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        folder: str,
        batch_rows: int | None = None,
    ):
        super().__init__(spark, tables, folder, batch_rows)
        self.mirror = Mirror(spark, folder)

    def handle(self, records: DataFrame, batch_id: int) -> None:
        current_month_snapshots = records.filter(
            is_current_month("file_month", "run_date")
        )
        candidates = current_month_snapshots.withColumn(
            "source_id", F.col("snapshot_id")
        )
        # Replays are idempotent: an applied snapshot is no newer than the mirror, so it is skipped.
        with temporary_table(self.mirror.newer_sources(candidates)) as sources:
            if not sources.isEmpty():
                all_rows = read_table(self.spark, self.tables, "booking_rows")
                rows = skew_join(
                    all_rows.filter(id_range_filter(sources)), sources, ["snapshot_id"]
                )
                self.mirror.replace(sources, clean_cells(rows, MIRROR_CELLS))
