"""Ingest workbooks into a landing table once, so downstream jobs never have to parse them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.bookings import has_booking_number, is_cancelled
from tripledger.operators.cleaning import clean_rule_cells
from tripledger.schemas import CELLS, WORKBOOK_KEY, string_fields_ddl
from tripledger.sources.folders import temporary_table
from tripledger.sources.stored import BatchTable
from tripledger.sources.workbooks import Sheets, read_workbooks, with_part_no


class WorkbookLanding:
    """Workbook landing tables. A batch is committed by its final write, to the `landed` table."""

    def __init__(self, spark: SparkSession, base_path: str):
        row_schema = f"workbook_id bigint, row_no bigint, branch_id bigint, {string_fields_ddl(CELLS)}"
        file_schema = (
            "workbook_id bigint, branch_id bigint, file_path string, part_no bigint"
        )
        self._rows = BatchTable(spark, f"{base_path}/workbook_rows", row_schema)
        self._landed = BatchTable(
            spark, f"{base_path}/landed", f"{file_schema}, headers array<string>"
        )
        self._quarantine = BatchTable(
            spark, f"{base_path}/quarantine", f"{file_schema}, reason string"
        )

    def load(self, workbook_files: DataFrame, batch_id: int) -> None:
        """Parse workbooks and write them as one batch. Reloading the same batch is idempotent."""
        with temporary_table(read_workbooks(workbook_files).records) as records:
            sheets = Sheets(records, CELLS)
            files = sheets.files().withColumnRenamed("error", "reason")
            self._rows.append(sheets.rows(), batch_id)
            self._quarantine.append(files.filter("reason IS NOT NULL"), batch_id)
            self._landed.append(files.filter("reason IS NULL"), batch_id)

    def load_new(self, workbook_files: DataFrame) -> None:
        """Incrementally load the workbooks that have not been processed yet."""
        self.load(self.unloaded(workbook_files), self._rows.next_batch())

    def unloaded(self, workbook_files: DataFrame) -> DataFrame:
        """Return the workbook files that are neither landed nor quarantined."""
        files = with_part_no(workbook_files)
        return files.join(self._loaded_files(), [*WORKBOOK_KEY, "part_no"], "left_anti")

    def rows(self) -> DataFrame:
        """Return the data rows of all landed workbooks, with raw cell values."""
        return self._rows.read(self._landed.batches())

    def quarantined(self) -> DataFrame:
        """Return the unreadable files, each with its failure `reason`."""
        return self._quarantine.read(self._landed.batches())

    def summary(self) -> DataFrame:
        """Return each workbook's `outcome` and its row, booking number and cancellation counts."""
        counts = (
            clean_rule_cells(self.rows())
            .groupBy(*WORKBOOK_KEY)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(
                    F.when(has_booking_number(), F.col("booking_no"))
                ).alias("number_count"),
                F.count_if(is_cancelled()).alias("cancelled_rows"),
            )
        )
        outcome = F.when(F.count("reason") > 0, "quarantined").otherwise("landed")
        return (
            self._loaded_files()
            .groupBy(*WORKBOOK_KEY)
            .agg(outcome.alias("outcome"))
            .join(counts, ["workbook_id", "branch_id"], "left")
            .fillna(0, ["row_count", "number_count", "cancelled_rows"])
        )

    def _loaded_files(self) -> DataFrame:
        return self._landed.read().unionByName(
            self.quarantined(), allowMissingColumns=True
        )
