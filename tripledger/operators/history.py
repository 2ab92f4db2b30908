"""Track changes to bookings across snapshots.

A single shuffle by booking key both selects its first row in each snapshot and compares those rows.
Hot keys (booking numbers on more than `CROWDED_ROWS` rows) are deduplicated beforehand, so their
window partitions hold at most one row per snapshot of the month, however skewed the input is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripledger.functions.bookings import (
    has_booking_number,
    is_cancelled,
    normalise_payment_mode,
    normalise_status,
)
from tripledger.functions.text import clean
from tripledger.operators.catalog import with_adjacent_snapshot_ids
from tripledger.operators.cleaning import clean_cells
from tripledger.operators.locating import (
    plan_broadcast_chunks,
    union_sequentially,
    join_catalog_in_chunks,
)
from tripledger.operators.rules import MAX_INLINE_ENTRIES, is_listed
from tripledger.operators.screening import bloom_prefilter
from tripledger.operators.skew import skew_join
from tripledger.schemas import BOOKING_KEY, CELLS, MONTH_KEY

BILLING_FIELDS = ("corporate", "status", "payment_mode", "cost_code")

# Fields that trigger a billing alert when they change.
WATCHED_FIELDS = ("payment_mode", "cost_code", "cancelled")

_COMPARED_CELLS = [cell for cell in CELLS if cell != "booking_no"]

# Hot-key threshold: a booking number with more rows is deduplicated before a single task sorts it.
CROWDED_ROWS = 20_000

# Four numeric hashes can be used in a hash aggregate, unlike a single wide digest.
_DIGESTS = [f"digest_{seed}" for seed in range(4)]


def _normalize_billing_cells(rows: DataFrame) -> DataFrame:
    """Normalise the booking number and billing fields for comparison."""
    cleaned = clean_cells(rows, ["booking_no", *BILLING_FIELDS])
    return cleaned.withColumns(
        {"status": normalise_status(), "payment_mode": normalise_payment_mode()}
    )


def _booking_window() -> WindowSpec:
    return Window.partitionBy(*BOOKING_KEY).orderBy("snapshot_id")


def _find_hot_numbers(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("booking_no").count().filter(F.col("count") > CROWDED_ROWS)


def _hot_number_filter(bookings: DataFrame) -> Column:
    """Build a predicate matching hot booking numbers, or all rows if too many to inline."""
    hot_keys = [
        row.booking_no
        for row in _find_hot_numbers(bookings).take(MAX_INLINE_ENTRIES + 1)
    ]
    return (
        F.col("booking_no").isin(hot_keys)
        if len(hot_keys) <= MAX_INLINE_ENTRIES
        else F.lit(True)
    )


def _deduplicate_hot_numbers(
    rows: DataFrame, values: Sequence[str], is_hot: Column
) -> DataFrame:
    """Select the key, `row_no` and `values`, keeping only a hot key's first row per snapshot."""
    key = ["snapshot_id", "booking_no"]
    first_values = (F.min_by(name, "row_no") for name in values)
    first_rows = rows.filter(is_hot).groupBy(*key).agg(F.min("row_no"), *first_values)
    return rows.filter(~is_hot).select(*key, "row_no", *values).union(first_rows)


def _first_row_per_snapshot(enriched: DataFrame) -> DataFrame:
    """Keep each booking's first row per snapshot, partitioned and sorted for `_booking_window`."""
    row_window = Window.partitionBy(*BOOKING_KEY).orderBy(
        "snapshot_id", F.asc_nulls_last("row_no")
    )
    is_first = ~F.lag("snapshot_id").over(row_window).eqNullSafe(F.col("snapshot_id"))
    return enriched.withColumn("is_top", is_first).filter("is_top").drop("is_top")


def get_observations(
    rows: DataFrame,
    catalog: DataFrame,
    values: Sequence[Column | str],
    prior_observations: DataFrame | None = None,
) -> DataFrame:
    """Return the first row's `values` per snapshot and cleaned booking number, with catalog columns.

    The values are null if none of the booking's rows in that snapshot has a `row_no`. Any
    `prior_observations` from earlier snapshots are unioned in first to share the shuffle and sort.
    """
    value_cols = rows.select(*values).columns
    bookings = rows.filter(has_booking_number()).select(
        "snapshot_id", "booking_no", "row_no", *values
    )
    masked_values = {
        name: F.when(F.isnotnull("row_no"), F.col(name)) for name in value_cols
    }
    deduped = _deduplicate_hot_numbers(
        bookings.withColumns(masked_values), value_cols, _hot_number_filter(bookings)
    )
    enriched = skew_join(deduped, catalog, ["snapshot_id"])
    if prior_observations is not None:
        enriched = enriched.unionByName(prior_observations, allowMissingColumns=True)
    return _first_row_per_snapshot(enriched).drop("row_no")


def _with_previous_values(enriched: DataFrame, values: Sequence[str]) -> DataFrame:
    """Keep each booking's first row per snapshot and add its previous observation as `before`.

    `before` holds the snapshot id and `values`. Both windows, and any other use of
    `_booking_window`, share one shuffle and one sort.
    """
    previous = F.lag(F.struct("snapshot_id", *values)).over(_booking_window())
    return _first_row_per_snapshot(enriched).withColumn("before", previous)


def _in_previous_snapshot() -> Column:
    return F.col("before.snapshot_id") == F.col("previous_snapshot_id")


def _detect_changes_by_digest(hashed_rows: DataFrame) -> DataFrame:
    """Build a preliminary change feed by comparing digests of the raw cells."""
    digest_changed = F.greatest(
        *(F.col(f"before.{name}") != F.col(name) for name in _DIGESTS)
    )
    next_seen = F.lead("snapshot_id").over(_booking_window())
    observations = _with_previous_values(hashed_rows, _DIGESTS).withColumn(
        "next_seen", next_seen
    )

    def build_change(id_col: str, previous_id_col: str, kind: Column) -> Column:
        ids = F.col(id_col).alias("snapshot_id"), F.col(previous_id_col).alias(
            "previous_snapshot_id"
        )
        return F.struct(*ids, kind.alias("change_kind"))

    # An observation can emit a change in its snapshot, plus a removal if the next one lacks it.
    kind = F.when(_in_previous_snapshot(), F.when(digest_changed, "edited")).otherwise(
        "added"
    )
    removal = F.when(
        ~F.col("next_seen").eqNullSafe(F.col("next_snapshot_id")), "removed"
    )
    changes = F.array(
        build_change("snapshot_id", "previous_snapshot_id", kind),
        build_change("next_snapshot_id", "snapshot_id", removal),
    )
    return observations.select("booking_no", F.inline(changes)).filter(
        "change_kind IS NOT NULL"
    )


def _find_updates(enriched: DataFrame) -> DataFrame:
    """Find bookings whose first row differs from the previous snapshot's after cleaning."""

    def name_if_changed(cell: str) -> Column:
        old, new = F.col(f"before.{cell}"), F.col(cell)
        return F.when(~old.eqNullSafe(new) & (clean(old) != clean(new)), cell)

    changed_columns = F.concat_ws(",", *map(name_if_changed, _COMPARED_CELLS))
    return (
        _with_previous_values(enriched, _COMPARED_CELLS)
        .withColumns(
            {"change_kind": F.lit("edited"), "changed_columns": changed_columns}
        )
        .filter(_in_previous_snapshot() & (F.col("changed_columns") != ""))
    )


def _find_updates_by_shuffle_join(
    rows: DataFrame, candidate_keys: DataFrame
) -> DataFrame:
    """Find updates by joining rows to their `change` in one shuffle.

    Used instead of `_find_updates` when broadcasting is not possible.
    """
    join_key = ["snapshot_id", "booking_no"]
    rank = F.row_number().over(
        Window.partitionBy(*join_key, "change").orderBy("row_no")
    )
    old = F.col("versions")[0]
    new = F.col("versions")[1]
    changed_columns = (
        F.when(old[i] != new[i], cell) for i, cell in enumerate(_COMPARED_CELLS)
    )
    return (
        rows.join(candidate_keys, join_key)
        .withColumn("place", rank)
        .filter("place = 1")
        .groupBy("change")
        .agg(F.collect_set(F.array(*map(clean, _COMPARED_CELLS))).alias("versions"))
        .filter(F.size("versions") > 1)
        .select("change.*", F.concat_ws(",", *changed_columns).alias("changed_columns"))
    )


def change_feed(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the bookings added, removed or edited in each snapshot since the previous one.

    Rows are compared by digest first. Cells are shuffled and cleaned only where digests differ,
    and for the few Bloom filter false positives, which then compare as equal.
    """
    bookings = clean_cells(rows, ["booking_no"]).filter(has_booking_number())
    snapshots = with_adjacent_snapshot_ids(
        catalog.select("snapshot_id", *MONTH_KEY).distinct()
    )
    is_hot = is_listed("booking_no", _find_hot_numbers(bookings))

    def join_snapshots(df: DataFrame, values: Sequence[str]) -> list[DataFrame]:
        return [
            chunk
            for _, chunk in join_catalog_in_chunks(
                _deduplicate_hot_numbers(df, values, is_hot), snapshots
            )
        ]

    cell_values = F.array(*(F.coalesce(cell, F.lit("")) for cell in _COMPARED_CELLS))
    digests = {
        name: F.xxhash64(F.lit(seed), "texts") for seed, name in enumerate(_DIGESTS)
    }
    hashed_chunks = join_snapshots(
        bookings.withColumn("texts", cell_values).withColumns(digests), _DIGESTS
    )
    changes = union_sequentially(
        [_detect_changes_by_digest(chunk) for chunk in hashed_chunks], keep=True
    )

    is_update = F.col("change_kind") == "edited"
    both_snapshot_ids = F.explode(F.array("previous_snapshot_id", "snapshot_id")).alias(
        "snapshot_id"
    )
    change_cols = ["snapshot_id", "booking_no", "previous_snapshot_id", "change_kind"]
    candidates = changes.filter(is_update).withColumn("change", F.struct(*change_cols))
    candidate_keys = candidates.select(both_snapshot_ids, "booking_no", "change")
    with_row_no = bookings.filter("row_no IS NOT NULL")
    if plan_broadcast_chunks(rows.sparkSession, snapshots.count(), F.lit(0)):
        chunks = join_snapshots(
            bloom_prefilter(with_row_no, candidate_keys, ["snapshot_id", "booking_no"]),
            _COMPARED_CELLS,
        )
        updates = union_sequentially(
            [
                _find_updates(chunk).select(*change_cols, "changed_columns")
                for chunk in chunks
            ]
        )
    else:
        updates = _find_updates_by_shuffle_join(
            _deduplicate_hot_numbers(with_row_no, _COMPARED_CELLS, is_hot),
            candidate_keys,
        )
    return updates.union(changes.filter(~is_update).select(*change_cols, F.lit("")))


def versions(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per booking and version of its billing fields."""
    billing = F.struct(*BILLING_FIELDS)
    return (
        get_observations(_normalize_billing_cells(rows), catalog, BILLING_FIELDS)
        .withColumn(
            "is_unchanged", billing.eqNullSafe(F.lag(billing).over(_booking_window()))
        )
        .filter("NOT is_unchanged")
        .select(
            *BOOKING_KEY,
            F.row_number().over(_booking_window()).alias("version_no"),
            *BILLING_FIELDS,
            F.col("snapshot_id").alias("from_snapshot_id"),
            F.col("run_date").alias("from_date"),
            F.lead("snapshot_id").over(_booking_window()).alias("to_snapshot_id"),
        )
    )


def count_status_transitions(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count occurrences and distinct bookings for each status transition, per month."""
    return (
        get_observations(
            _normalize_billing_cells(rows),
            catalog,
            [F.col("status").alias("to_status")],
        )
        .withColumn("from_status", F.lag("to_status").over(_booking_window()))
        .filter("from_status != to_status")
        .groupBy(*BOOKING_KEY, "from_status", "to_status")
        .count()
        .groupBy("file_month", "from_status", "to_status")
        .agg(
            F.sum("count").alias("transition_count"),
            F.count("*").alias("booking_count"),
        )
    )


def compute_correction_delays(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count payment mode and cost code corrections per client and summarise their delay in days."""
    fields = ("payment_mode", "cost_code")
    observations = get_observations(
        _normalize_billing_cells(rows), catalog, ["corporate", *fields]
    )
    first_observation = F.first(F.struct("corporate", "run_date", *fields)).over(
        _booking_window()
    )
    days_since_first = F.datediff("run_date", "first.run_date")

    def compute_delay(field: str) -> Column:
        changed_snapshot_id = F.when(
            F.col(field) != F.col(f"first.{field}"), F.col("snapshot_id")
        )
        return F.min_by(days_since_first, changed_snapshot_id).alias(field)

    return (
        observations.withColumn("first", first_observation)
        .groupBy(*BOOKING_KEY, F.col("first.corporate").alias("corporate"))
        .agg(*map(compute_delay, fields))
        .unpivot("corporate", list(fields), "field_name", "days")
        .groupBy("corporate", "field_name")
        .agg(
            F.count("*").alias("booking_count"),
            F.count("days").alias("corrected_count"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def get_billing_observations(
    rows: DataFrame, catalog: DataFrame, prior_observations: DataFrame | None = None
) -> DataFrame:
    """Return watched fields per booking and snapshot, marked `is_new`, plus prior observations."""
    cancelled = F.when(is_cancelled(), "yes").otherwise("no")
    billing_rows = _normalize_billing_cells(rows).withColumn("cancelled", cancelled)
    observations = get_observations(
        billing_rows,
        catalog.withColumn("is_new", F.lit(True)),
        WATCHED_FIELDS,
        prior_observations,
    )
    return observations.select(*BOOKING_KEY, "snapshot_id", *WATCHED_FIELDS, "is_new")


def with_previous_observation(observations: DataFrame) -> DataFrame:
    """Add each booking's previous billing observation as `before`, and an `is_last` flag."""
    previous = F.lag(F.struct("snapshot_id", *WATCHED_FIELDS)).over(_booking_window())
    is_last = F.lead("snapshot_id").over(_booking_window()).isNull()
    return observations.withColumns({"before": previous, "is_last": is_last})


def build_billing_alerts(observations: DataFrame) -> DataFrame:
    """Build one alert per observation and watched field that differs from its `before` value."""
    fields = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(f"before.{field}").alias("old_value"),
            F.col(field).alias("new_value"),
        )
        for field in WATCHED_FIELDS
    ]
    return (
        observations.select("*", F.inline(F.array(*fields)))
        .filter("old_value != new_value")
        .select(
            "snapshot_id",
            "booking_no",
            "field_name",
            *MONTH_KEY,
            F.col("before.snapshot_id").alias("previous_snapshot_id"),
            "old_value",
            "new_value",
        )
    )
