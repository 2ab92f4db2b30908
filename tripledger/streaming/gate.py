"""Release each download run once the extract log shows that all its tasks have succeeded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.periods import extract_months
from tripledger.schemas import RUN_KEY
from tripledger.sources.stored import KeyedTable
from tripledger.streaming.following import TableStream

_OUTCOME_FIELDS = (
    "branch_id bigint, run_at timestamp_ntz, expected_tasks int, succeeded_tasks int, "
    "failed_tasks int, outcome string"
)


def get_run_status(extract_log: DataFrame) -> DataFrame:
    """Classify each run as failed, released or waiting. Duplicate log entries are ignored."""
    expected_count = F.size(extract_months(F.to_date("run_at")))
    succeeded_tasks = F.collect_set(F.when(F.col("success"), F.col("task_no")))
    failed_tasks = F.collect_set(F.when(~F.col("success"), F.col("task_no")))
    outstanding_tasks = F.array_except(
        F.sequence(F.lit(1), expected_count), succeeded_tasks
    )
    outcome = (
        F.when(F.size(failed_tasks) > 0, "failed")
        .when(F.size(outstanding_tasks) == 0, "released")
        .otherwise("waiting")
    )
    return extract_log.groupBy(*RUN_KEY).agg(
        expected_count.alias("expected_tasks"),
        F.size(succeeded_tasks).alias("succeeded_tasks"),
        F.size(failed_tasks).alias("failed_tasks"),
        outcome.alias("outcome"),
    )


class RunOutcomeStream(TableStream):
    """Maintains `outcomes`, recomputing a run's status from all its tasks on each new log entry."""

    follows = ["extract_log"]
    fields = "run_at timestamp_ntz, branch_id bigint, task_no int, success boolean"

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        folder: str,
        batch_rows: int | None = None,
    ):
        super().__init__(spark, tables, folder, batch_rows)
        self.outcomes = KeyedTable(
            spark, f"{folder}/run_outcomes", _OUTCOME_FIELDS, RUN_KEY
        )

    def handle(self, records: DataFrame, batch_id: int) -> None:
        tasks = self.accepted.read_near(records).join(records, RUN_KEY, "left_semi")
        self.outcomes.upsert(get_run_status(tasks), batch_id)
