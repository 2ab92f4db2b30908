"""Maintain the mirror table: an unfiltered six-column copy of each branch's current month."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.jobs.handover import Handover
from tripledger.operators.cleaning import clean_cells
from tripledger.schemas import MANIFEST_KEY, MIRROR_CELLS, string_fields_ddl
from tripledger.sources.stored import GroupedTable, KeyedTable
from tripledger.sources.workbooks import missing_headers_column

logger = logging.getLogger(__name__)

MISSING_HEADERS = "missing_headers"


class Mirror(GroupedTable):
    """Per-branch mirror table. `source_id` identifies a branch's source and increases over time."""

    def __init__(self, spark: SparkSession, base_path: str):
        lineage_fields = "branch_id bigint, row_no bigint, source_id bigint"
        super().__init__(
            spark,
            f"{base_path}/mirror",
            schema=f"{lineage_fields}, {string_fields_ddl(MIRROR_CELLS)}",
            group_schema="branch_id bigint, source_id bigint",
            key=["branch_id"],
        )
        self.rejected = KeyedTable(
            spark,
            f"{base_path}/mirror/rejected_sources",
            "branch_id bigint, manifest_id bigint, file_path string, reason string, "
            "missing_headers array<string>",
            MANIFEST_KEY,
        )

    def newer_sources(self, candidates: DataFrame) -> DataFrame:
        """Return each branch's latest candidate by `source_id` if its mirror is stale or absent."""
        recency_rank = F.row_number().over(
            Window.partitionBy("branch_id").orderBy(F.desc("source_id"))
        )
        current_sources = self.groups().withColumnRenamed("source_id", "_held_id")
        return (
            candidates.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .join(current_sources, "branch_id", "left")
            .filter("_held_id IS NULL OR source_id > _held_id")
            .drop("_age", "_held_id")
        )

    def refresh(self, handover: Handover) -> None:
        """Refresh each mirror from its latest valid source. Record invalid sources as rejected."""
        rejection_reason = F.coalesce(
            "failure", F.when(F.size("missing_headers") > 0, MISSING_HEADERS)
        )
        sources = (
            handover.entries.filter("is_mirror_source")
            .withColumn("missing_headers", missing_headers_column(MIRROR_CELLS))
            .withColumns(
                {"reason": rejection_reason, "source_id": F.col("manifest_id")}
            )
        )
        self.rejected.upsert(sources.filter("reason IS NOT NULL"))
        latest_sources = self.newer_sources(sources.filter("reason IS NULL"))
        self.replace(
            latest_sources,
            clean_cells(handover.rows_of(latest_sources, ["source_id"]), MIRROR_CELLS),
        )

    def try_refresh(self, read_handover: Callable[[], Handover]) -> bool:
        """Run `refresh`, logging any error so the job can continue. Return True on success."""
        try:
            self.refresh(read_handover())
        except Exception:
            logger.warning(
                "the mirror was not refreshed and keeps its earlier rows", exc_info=True
            )
            return False
        return True
