"""Alert billing when an existing booking is cancelled, reinstated or billed differently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.jobs.steps import log_failures
from tripledger.operators import history
from tripledger.operators.catalog import collect_months
from tripledger.schemas import BOOKING_KEY, MONTH_KEY, TABLE_SCHEMAS, string_fields_ddl
from tripledger.sources.folders import temporary_table
from tripledger.sources.stored import BatchTable, KeyedTable
from tripledger.streaming.following import SnapshotStream

_ALERT_FIELDS = (
    "snapshot_id bigint, booking_no string, field_name string, branch_id bigint, file_month date, "
    "previous_snapshot_id bigint, old_value string, new_value string"
)
_OBSERVATION_FIELDS = f"{TABLE_SCHEMAS['ledger_keys']}, snapshot_id bigint, {string_fields_ddl(history.WATCHED_FIELDS)}"


class BillingChangeStream(SnapshotStream):
    """Compare new snapshots with each booking's `last_known` values and append changes to `alerts`.

    A snapshot arriving after a newer one for its month raises no alerts and is recorded in `late`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        folder: str,
        batch_rows: int | None = None,
    ):
        super().__init__(spark, tables, folder, batch_rows)
        self.alerts = BatchTable(spark, f"{folder}/alerts", _ALERT_FIELDS)
        self.late = BatchTable(
            spark, f"{folder}/late_snapshots", f"{self.fields}, newest bigint"
        )
        self.last_known = KeyedTable(
            spark,
            f"{folder}/last_known",
            _OBSERVATION_FIELDS,
            BOOKING_KEY,
            ["file_month"],
        )

    def handle(self, records: DataFrame, batch_id: int) -> None:
        if self.last_known.has(batch_id):
            return
        state = self.last_known.current().filter(
            F.col("file_month").isin(collect_months(records))
        )
        watermarks = state.groupBy(*MONTH_KEY).agg(F.max("snapshot_id").alias("newest"))
        self.late.append(
            records.join(watermarks, MONTH_KEY).filter("snapshot_id < newest"), batch_id
        )
        late_snapshots = self.late.read([batch_id]).select("snapshot_id")
        log_failures(late_snapshots, "late snapshots", self.late.path)

        on_time = records.join(late_snapshots, "snapshot_id", "left_anti")
        observations = history.get_billing_observations(
            self.rows_of(on_time), on_time, state
        )
        timeline = history.with_previous_observation(observations)
        with temporary_table(timeline.filter("is_new")) as new_observations:
            self.alerts.append(history.build_billing_alerts(new_observations), batch_id)
            self.last_known.upsert(new_observations.filter("is_last"), batch_id)
