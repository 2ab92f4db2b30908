"""Input table access and output folder resolution for the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.cleaning import clean_cells
from tripledger.operators.ledger import clean_ledger_numbers, merge_ledger, new_rows
from tripledger.operators.rules import LIST_CELLS, Rules
from tripledger.sources.folders import work_folder
from tripledger.sources.tables import read_table


class Inputs:
    """The input tables in a folder, prepared for use by the operators."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def rows(self) -> DataFrame:
        """Raw booking rows from all snapshots."""
        return self.table("booking_rows")

    @cached_property
    def catalog(self) -> DataFrame:
        """Snapshot metadata, with one row per snapshot."""
        return self.table("snapshot_files")

    @cached_property
    def ledger(self) -> DataFrame:
        """Cleaned booking numbers that were processed before the first snapshot."""
        return clean_ledger_numbers(self.table("ledger_keys"))

    @cached_property
    def portal(self) -> DataFrame:
        """Cleaned portal bookings in their current state."""
        return clean_cells(self.table("portal_bookings"))

    @cached_property
    def rules(self) -> Rules:
        """Rule lists of denied clients, key accounts and allowed agents."""
        return Rules(**{name: self.table(name) for name in LIST_CELLS})

    def new_rows(self) -> DataFrame:
        """Return the rows that are new when their snapshot is processed."""
        return new_rows(self.rows, self.catalog, self.ledger, self.rules)

    def merged_ledger(self) -> DataFrame:
        """Return the ledger after merging in all snapshots."""
        return merge_ledger(self.rows, self.catalog, self.ledger, self.rules)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new work folder."""
    return output or work_folder(spark, "output")
