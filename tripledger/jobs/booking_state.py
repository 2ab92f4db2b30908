"""Latest-state table of all bookings, updated incrementally from snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.bookings import has_booking_number
from tripledger.operators.catalog import id_range_filter
from tripledger.operators.latest import STATE_KEY, merge_states, get_latest_state
from tripledger.operators.skew import skew_join
from tripledger.schemas import CELLS, string_fields_ddl
from tripledger.sources.folders import temporary_table
from tripledger.sources.stored import BatchTable, KeyedTable

_STATE_FIELDS = (
    f"branch_id bigint, {string_fields_ddl(CELLS)}, file_month date, first_snapshot_id bigint, "
    "last_snapshot_id bigint, snapshot_count bigint"
)


class BookingState:
    """Persisted booking state. Loads are idempotent and may overlap or arrive out of order.

    A load records its snapshots first and upserts last. The upsert commits the load, so an
    interrupted load is ignored and can simply be retried.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        row_schema = f"snapshot_id bigint, row_no bigint, branch_id bigint, {string_fields_ddl(CELLS)}"
        snapshot_schema = "snapshot_id bigint, branch_id bigint, file_month date"
        self._loads = BatchTable(
            spark, f"{output_dir}/loaded_snapshots", snapshot_schema
        )
        self._unnumbered = BatchTable(spark, f"{output_dir}/quarantine", row_schema)
        self._state = KeyedTable(
            spark, f"{output_dir}/booking_state", _STATE_FIELDS, STATE_KEY
        )

    def load(self, catalog: DataFrame, rows: DataFrame) -> None:
        """Upsert the bookings from catalog snapshots that have not been loaded yet."""
        new_snapshots = catalog.join(
            self._loads.read(self._state.batches()), "snapshot_id", "left_anti"
        )
        if new_snapshots.isEmpty():
            return
        batch_id = self._loads.next_batch()
        self._loads.append(new_snapshots, batch_id)
        batch_snapshots = self._loads.read([batch_id])
        batch_rows = skew_join(
            rows.filter(id_range_filter(batch_snapshots)),
            batch_snapshots,
            ["snapshot_id"],
        )
        with temporary_table(get_latest_state(batch_rows)) as state:
            missing_key_rows = state.filter(~has_booking_number()).select(
                "*", "unnumbered.*"
            )
            self._unnumbered.append(missing_key_rows, batch_id)
            self._state.upsert(
                merge_states(state.filter(has_booking_number()), self.current()),
                batch_id,
            )

    def current(self) -> DataFrame:
        """Return the latest record for each branch and booking number."""
        return self._state.current()

    def quarantined(self) -> DataFrame:
        """Return the loaded rows that were quarantined for having no booking number."""
        return self._unnumbered.read(self._state.batches())
