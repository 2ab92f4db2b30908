"""Detect new bookings by deduplicating a snapshot history against the ledger.

Sequential processing adds each booking number to the ledger in the first snapshot where it is
eligible. That is a minimum per booking number, so one aggregation handles a history of any length.

`rows` are raw snapshot rows, `catalog` has one row per snapshot, and `ledger` holds the cleaned
booking numbers stored earlier. `snapshot_id` may have any type that sorts in processing order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.bookings import has_booking_number
from tripledger.operators.cleaning import (
    clean_cells,
    clean_rule_cells,
    clean_detail_cells,
)
from tripledger.operators.locating import union_sequentially, join_catalog_in_chunks
from tripledger.operators.rules import Rules
from tripledger.operators.screening import bloom_prefilter
from tripledger.operators.skew import skew_join
from tripledger.schemas import BOOKING_KEY, MONTH_KEY

_NO_SALT = 0


def clean_ledger_numbers(ledger_keys: DataFrame) -> DataFrame:
    """Clean a raw ledger's booking numbers and drop blanks. Duplicates are harmless and are kept."""
    return clean_cells(ledger_keys.select(*BOOKING_KEY)).filter(has_booking_number())


def filter_eligible_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Clean the rule columns and keep the rows that pass the status filter and the deny-list."""
    return clean_rule_cells(rows).filter(rules.is_eligible)


def _row_salt() -> Column:
    """Return a salt derived from the row position, encoded as one bit of a 64-bit mask.

    A booking rarely moves far between snapshots, so it has one or two salts. A hot key has all 64.
    """
    return F.expr("shiftleft(1L, pmod(hash(shiftright(row_no, 8)), 64))")


def merge_ledger(
    rows: DataFrame,
    catalog: DataFrame,
    ledger: DataFrame,
    rules: Rules,
    keep: bool = False,
) -> DataFrame:
    """Merge all snapshots into the ledger. `added_by` is null for existing booking numbers.

    `salts` is a bitmask of the salts of a number's eligible rows, used by `join_ledger_entries`.
    Set `keep` to materialize the result for reuse.
    """
    eligible_rows = filter_eligible_rows(rows, rules).filter(has_booking_number())
    added_by = F.when(~F.bool_or(F.col("snapshot_id").isNull()), F.min("snapshot_id"))
    chunks = [
        chunk_rows.select(*BOOKING_KEY, "snapshot_id", _row_salt().alias("salt"))
        .unionByName(
            ledger.filter(chunk_filter).select(*BOOKING_KEY), allowMissingColumns=True
        )
        .groupBy(*BOOKING_KEY)
        .agg(added_by.alias("added_by"), F.bit_or("salt").alias("salts"))
        for chunk_filter, chunk_rows in join_catalog_in_chunks(eligible_rows, catalog)
    ]
    return union_sequentially(chunks, keep)


def join_ledger_entries(
    rows: DataFrame,
    entries: DataFrame,
    join_keys: Sequence[str],
    is_eligible: Column | bool = True,
    scatter: bool = True,
) -> DataFrame:
    """Left-join eligible rows to merged ledger entries, salting to avoid booking number skew.

    Each entry is replicated per salt. Ineligible rows and rows without a booking number need no
    match and are salted by position. If `scatter` is false, they join to unsalted entries instead.
    """
    fallback_salt = F.xxhash64("snapshot_id", "row_no") if scatter else _NO_SALT
    salt = F.when(has_booking_number() & is_eligible, _row_salt()).otherwise(
        fallback_salt
    )
    all_salts = "filter(transform(sequence(0, 63), bit -> salts & shiftleft(1L, bit)), s -> s != 0)"
    salts = F.expr(f"if(bit_count(salts) > 1, {all_salts}, array(salts))")
    replicated = entries.withColumn("_salt", F.explode_outer(salts)).drop("salts")
    return skew_join(
        rows.withColumn("_salt", salt), replicated, [*join_keys, "_salt"], "left"
    ).drop("_salt")


def mark_unseen(
    rows: DataFrame,
    merged_ledger: DataFrame,
    is_eligible: Column | bool = True,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Flag eligible rows as `is_unseen` if their booking number is blank or their snapshot added it.

    With a `catalog`, only rows from its snapshots are flagged, and they gain its columns. Those
    columns are joined to the narrow ledger entries first to avoid shuffling the rows twice.
    """
    join_keys = ["snapshot_id", "booking_no"]
    added = merged_ledger.filter("added_by IS NOT NULL").selectExpr(
        "added_by AS snapshot_id", "booking_no", "salts", "true AS is_unseen"
    )
    if catalog is None:
        marked = join_ledger_entries(rows, added, join_keys, is_eligible)
        return marked.withColumn(
            "is_unseen", F.coalesce("is_unseen", ~has_booking_number())
        )
    blank_entry = {
        "booking_no": F.lit(""),
        "salts": F.lit(_NO_SALT),
        "is_unseen": F.lit(True),
    }
    entries = skew_join(added, catalog, ["snapshot_id"]).unionByName(
        catalog.withColumns(blank_entry)
    )
    marked = join_ledger_entries(
        rows, entries.hint("merge"), join_keys, is_eligible, scatter=False
    )
    return marked.withColumn("is_unseen", F.isnotnull("is_unseen"))


def new_rows_from_merged_ledger(
    rows: DataFrame, catalog: DataFrame, merged_ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Compute `new_rows` from an already materialized `merge_ledger` result.

    Most rows in a history have been seen before, and a Bloom filter drops nearly all of those at
    scan time. The rest are few enough to shuffle, so the ledger is never broadcast.
    """
    added = merged_ledger.filter("added_by IS NOT NULL").withColumnRenamed(
        "added_by", "snapshot_id"
    )
    candidates = bloom_prefilter(
        filter_eligible_rows(rows, rules),
        added,
        ["snapshot_id", "booking_no"],
        or_else=~has_booking_number(),
    )
    marked = mark_unseen(candidates, merged_ledger.hint("merge"), catalog=catalog)
    return clean_detail_cells(marked.filter("is_unseen").drop("is_unseen"))


def new_rows(
    rows: DataFrame, catalog: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Return the cleaned, eligible rows that are new as of their snapshot, with catalog columns.

    Duplicate booking numbers within a snapshot are kept, and rows without a number are always new.
    """
    merged = merge_ledger(rows, catalog, ledger, rules, keep=True)
    return new_rows_from_merged_ledger(rows, catalog, merged, rules)


def get_new_numbers(new_bookings: DataFrame) -> DataFrame:
    """Return the distinct non-blank booking numbers to add to the ledger, routed or not."""
    numbered = new_bookings.filter(has_booking_number())
    return numbered.select(
        *BOOKING_KEY, F.col("snapshot_id").alias("added_by")
    ).distinct()


def compute_ledger_growth(merged_ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the booking numbers each snapshot added, with its month's total before and after."""
    additions = merged_ledger.select(
        *MONTH_KEY, F.col("added_by").alias("snapshot_id"), F.lit(1).alias("numbers")
    )
    all_snapshots = catalog.select(*MONTH_KEY, "snapshot_id", F.lit(0).alias("numbers"))
    # Existing entries have a null snapshot ID, so they sort first and seed the running total.
    month_window = Window.partitionBy(*MONTH_KEY).orderBy(
        F.asc_nulls_first("snapshot_id")
    )
    return (
        additions.unionByName(all_snapshots)
        .groupBy(*MONTH_KEY, "snapshot_id")
        .agg(F.sum("numbers").alias("numbers_added"))
        .withColumn("numbers_after", F.sum("numbers_added").over(month_window))
        .filter(F.col("snapshot_id").isNotNull())
        .select(
            "snapshot_id",
            *MONTH_KEY,
            (F.col("numbers_after") - F.col("numbers_added")).alias("numbers_before"),
            "numbers_added",
            "numbers_after",
        )
    )
