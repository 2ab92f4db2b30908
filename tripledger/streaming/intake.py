"""Count bookings per hub and entry day from a stream with duplicate submissions and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.bookings import is_btc
from tripledger.functions.periods import month_start
from tripledger.operators.catalog import collect_months
from tripledger.operators.cleaning import clean_cells
from tripledger.schemas import CELLS, TABLE_SCHEMAS
from tripledger.sources.folders import temporary_table
from tripledger.sources.stored import BatchTable, KeyedTable
from tripledger.streaming.following import TableStream

_DAY_KEY = ["hub", "entry_day"]
_COUNT_COLUMNS = ["submission_count", "btc_count", "repeat_count"]


def _deduplicate_submissions(bookings: DataFrame) -> DataFrame:
    """Return one row per distinct submission, with its `fingerprint` and occurrence `count`."""
    content = F.array(*(F.col(name).cast("string") for name in ["branch_id", *CELLS]))
    return bookings.groupBy(
        F.unhex(F.sha2(F.to_json(content), 256)).alias("fingerprint"),
        "hub",
        F.to_date("booking_on").alias("entry_day"),
        month_start("booking_on").alias("entry_month"),
        is_btc().alias("is_btc"),
    ).count()


class IntakeStream(TableStream):
    """Maintains `daily_counts` and writes bookings without an entry time to `quarantine`."""

    follows = ["portal_bookings"]
    fields = "booking_id bigint"

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        folder: str,
        batch_rows: int | None = None,
    ):
        super().__init__(spark, tables, folder, batch_rows)
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.daily_counts = KeyedTable(
            spark,
            f"{folder}/daily_counts",
            f"hub string, entry_day date, {counts_ddl}",
            _DAY_KEY,
        )
        booking_schema = TABLE_SCHEMAS["portal_bookings"]
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", booking_schema)
        self._seen = BatchTable(
            spark,
            f"{folder}/seen",
            "fingerprint binary, entry_month date",
            ["entry_month"],
        )

    def handle(self, records: DataFrame, batch_id: int) -> None:
        if self._seen.has(batch_id):
            return
        bookings = clean_cells(self.fetch("portal_bookings", records, "booking_id"))
        self.quarantine.append(bookings.filter("booking_on IS NULL"), batch_id)
        with temporary_table(
            _deduplicate_submissions(bookings.filter("booking_on IS NOT NULL"))
        ) as submissions:
            seen = self._seen.read_months(collect_months(submissions, "entry_month"))
            flagged_submissions = submissions.join(
                seen.select("fingerprint", F.lit(True).alias("was_seen")),
                "fingerprint",
                "left",
            )
            # Write the counts first, so a replay after a failure between the two writes does not
            # treat this batch's own submissions as already seen.
            self.daily_counts.upsert(
                self._updated_counts(flagged_submissions), batch_id
            )
            self._seen.append(flagged_submissions.filter("was_seen IS NULL"), batch_id)

    def _updated_counts(self, flagged_submissions: DataFrame) -> DataFrame:
        is_new = F.col("was_seen").isNull()
        increments = flagged_submissions.groupBy(*_DAY_KEY).agg(
            F.count_if(is_new).alias("submission_count"),
            F.count_if(is_new & F.col("is_btc")).alias("btc_count"),
            (F.sum("count") - F.count_if(is_new)).alias("repeat_count"),
        )
        stored_counts = self.daily_counts.current().select(
            *_DAY_KEY, F.struct(*_COUNT_COLUMNS).alias("stored")
        )
        totals = {
            name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
            for name in _COUNT_COLUMNS
        }
        return increments.join(stored_counts, _DAY_KEY, "left").withColumns(totals)
