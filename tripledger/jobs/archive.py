"""Archive of all snapshots, partitioned by the month their data covers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.periods import month_label, month_start
from tripledger.operators.catalog import id_range_filter
from tripledger.operators.cleaning import clean_cells
from tripledger.operators.locating import join_catalog_in_chunks
from tripledger.schemas import CELLS, MONTH_KEY, string_fields_ddl
from tripledger.sources.folders import temporary_table
from tripledger.sources.stored import GroupedTable, unsorted_writes


class SnapshotArchive(GroupedTable):
    """Cleaned snapshot rows, partitioned by month. Filter on `month_folder` to prune partitions."""

    def __init__(self, spark: SparkSession, output_dir: str):
        lineage_fields = (
            "snapshot_id bigint, row_no bigint, branch_id bigint, month_folder string"
        )
        super().__init__(
            spark,
            f"{output_dir}/archive",
            schema=f"{lineage_fields}, {string_fields_ddl(CELLS)}",
            group_schema="snapshot_id bigint",
            key=["snapshot_id"],
            partition_by=["month_folder"],
        )

    def store(self, catalog: DataFrame, rows: DataFrame) -> None:
        """Archive the catalog's snapshots, overwriting any rows already stored for them."""
        month_folder = month_label("file_month").alias("month_folder")
        snapshots = catalog.select("snapshot_id", *MONTH_KEY, month_folder)
        chunks = join_catalog_in_chunks(
            rows.filter(id_range_filter(catalog)), snapshots
        )
        with unsorted_writes(rows.sparkSession):
            self.replace(
                snapshots, *(clean_cells(chunk_rows) for _, chunk_rows in chunks)
            )

    def store_new(
        self, catalog: DataFrame, rows: DataFrame, rewrite_month: date | None = None
    ) -> None:
        """Archive new snapshots, and overwrite those in `rewrite_month` if it is given."""
        archived = self.groups().withColumn("is_held", F.lit(True))
        needs_write = F.isnull("is_held") | (
            F.col("file_month") == month_start(F.lit(rewrite_month))
        )
        with temporary_table(
            catalog.join(archived, "snapshot_id", "left").filter(needs_write)
        ) as pending:
            if not pending.isEmpty():
                self.store(pending, rows)
