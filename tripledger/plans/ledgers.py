"""Queries that import, merge, export and summarise the ledger of processed booking numbers."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.bookings import has_booking_number
from tripledger.jobs.ledger import StoredLedger
from tripledger.operators.cleaning import clean_rule_cells
from tripledger.operators.ledger import compute_ledger_growth, merge_ledger
from tripledger.operators.skew import skew_join
from tripledger.operators.summaries import ledger_filter, probe_ledger_filter
from tripledger.plans.inputs import Inputs, resolve_output_folder
from tripledger.schemas import BOOKING_KEY
from tripledger.sources.ledger_csv import export_ledgers, parse_ledgers
from tripledger.sources.stored import save_version


def ledger_csv_import(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the monthly CSV ledgers of all branches into the stored ledger."""
    ledger = StoredLedger(spark, resolve_output_folder(spark, output))
    ledger.merge(parse_ledgers(Inputs(spark, tables).table("ledger_files")))
    return ledger.read().select(*BOOKING_KEY)


def ledger_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge all snapshots' booking numbers into the stored ledger and export it as monthly CSVs."""
    inputs = Inputs(spark, tables)
    folder = resolve_output_folder(spark, output)
    ledger = StoredLedger(spark, folder)
    ledger.merge(inputs.ledger.distinct())
    merged = merge_ledger(inputs.rows, inputs.catalog, ledger.read(), inputs.rules)
    ledger.append(merged.filter("added_by IS NOT NULL"), ledger.next_batch())
    export_ledgers(ledger.read(), f"{folder}/ledger_csv")
    return ledger.read().select(*BOOKING_KEY, "added_by")


def ledger_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count the monthly ledger's entries before and after each snapshot, and the entries added."""
    inputs = Inputs(spark, tables)
    return compute_ledger_growth(inputs.merged_ledger(), inputs.catalog)


def ledger_membership_screen(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the ledger and use it alone to flag definitely new booking numbers."""
    inputs = Inputs(spark, tables)
    folder = resolve_output_folder(spark, output)
    bloom_filter = save_version(ledger_filter(inputs.ledger), f"{folder}/ledger_filter")
    numbered_rows = clean_rule_cells(inputs.rows).filter(has_booking_number())
    enriched_rows = skew_join(numbered_rows, inputs.catalog, ["snapshot_id"])
    return probe_ledger_filter(
        enriched_rows.select(*BOOKING_KEY).distinct(), bloom_filter
    )
