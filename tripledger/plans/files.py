"""Queries on raw workbooks and manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.jobs.handover import open_handover
from tripledger.jobs.landing import WorkbookLanding
from tripledger.jobs.mirror import Mirror
from tripledger.operators.handover import check_entries, manifest_outcomes
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import MANIFEST_KEY, MIRROR_CELLS
from tripledger.sources.manifests import manifest_entries, parse_manifests
from tripledger.sources.stored import save_version
from tripledger.sources.workbooks import build_header_report, read_workbooks


def workbook_landing(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest each workbook once into a table of string columns and quarantine unreadable files."""
    landing = WorkbookLanding(spark, resolve_output_folder(spark, output))
    landing.load_new(Inputs(spark, tables).table("workbook_files"))
    return landing.rows()


def workbook_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """List the missing columns that reports pad per workbook, and whether the mirror rejects it."""
    workbook_files = Inputs(spark, tables).table("workbook_files")
    return build_header_report(read_workbooks(workbook_files, cells=()).books())


def manifest_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List manifest file entries with their position and date, and quarantine invalid manifests."""
    manifests = parse_manifests(Inputs(spark, tables).table("manifest_files"))
    invalid = manifests.filter("defect IS NOT NULL")
    quarantined = invalid.select(*MANIFEST_KEY, F.col("defect").alias("reason"), "body")
    save_version(
        quarantined, f"{resolve_output_folder(spark, output)}/invalid_manifests"
    )
    file_columns = [
        "shape",
        "file_path",
        "file_date",
        "is_current_month",
        "is_mirror_source",
    ]
    return manifest_entries(manifests).select(
        "manifest_id", "entry_no", "branch_id", *file_columns
    )


def manifest_preflight(spark: SparkSession, tables: str) -> DataFrame:
    """Validate manifests before reporting to show which will fail, why and after how many files."""
    inputs = Inputs(spark, tables)
    manifests = parse_manifests(inputs.table("manifest_files"))
    workbooks = read_workbooks(inputs.table("workbook_files"), cells=()).books()
    return manifest_outcomes(
        manifests, check_entries(manifest_entries(manifests), workbooks)
    )


def mirror_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Overwrite each branch's six-column mirror with data from its latest valid workbook."""
    inputs = Inputs(spark, tables)
    mirror = Mirror(spark, resolve_output_folder(spark, output))
    manifest_files = inputs.table("manifest_files")
    workbook_files = inputs.table("workbook_files")
    mirror.refresh(open_handover(manifest_files, workbook_files, mirror_only=True))
    manifest_id = F.col("source_id").alias("manifest_id")
    return mirror.read().select("branch_id", "row_no", manifest_id, *MIRROR_CELLS)
