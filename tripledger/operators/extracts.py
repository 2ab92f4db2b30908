"""Plan extract runs, check their completeness and build their manifests."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions import periods
from tripledger.operators.skew import skew_join
from tripledger.schemas import RUN_KEY

# Name of the producing job, as recorded in manifests.
DOWNLOADED_BY = "tripledger-extract"

_MANIFEST_BODY_SCHEMA = (
    "files array<struct<file_path: string, file_date: string>>, is_full_month boolean, "
    "run_date string, downloaded_by string, task_count int"
)


def plan_tasks(runs: DataFrame) -> DataFrame:
    """Plan one task per run and month extracted on its `run_date`. Ranges include future days."""
    months = F.posexplode(periods.extract_months("run_date")).alias(
        "task_no", "from_date"
    )
    return runs.select("*", months).withColumns(
        {
            "task_no": F.col("task_no") + 1,
            "to_date": F.last_day("from_date"),
            "fiscal_year": periods.fiscal_year("from_date"),
            "file_name": periods.extract_file_name("from_date"),
            "task_label": periods.extract_label("from_date", "run_date"),
            "is_full_month": F.lit(True),
        }
    )


def plan_backfill(
    extract_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Plan each logged branch's daily tasks over an inclusive date range, flagging those `done`."""
    days = F.explode(
        F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))
    )
    tasks = plan_tasks(
        extract_log.select("branch_id").distinct().withColumn("run_date", days)
    )
    succeeded = extract_log.filter("success").select(
        "branch_id",
        F.to_date("run_at").alias("run_date"),
        "file_date",
        F.lit(True).alias("done"),
    )
    return (
        tasks.withColumn("file_date", F.col("from_date").cast("string"))
        .join(succeeded.distinct(), ["branch_id", "run_date", "file_date"], "left")
        .fillna(False, ["done"])
        .drop("file_date")
    )


def join_bookings_to_tasks(portal: DataFrame, tasks: DataFrame) -> DataFrame:
    """Join each task to its branch's bookings with a pickup in the task's date range.

    Date ranges are whole months, so the range join reduces to an equi-join on the month.
    """
    with_month = portal.withColumn("from_date", periods.month_start("cab_required_on"))
    return skew_join(
        with_month.filter("from_date IS NOT NULL"), tasks, ["branch_id", "from_date"]
    )


def get_bookings_as_of_run(portal: DataFrame, extract_log: DataFrame) -> DataFrame:
    """Return, for each logged run, the bookings in its date ranges entered by its `run_at`."""
    runs = (
        extract_log.select(*RUN_KEY)
        .distinct()
        .withColumn("run_date", F.to_date("run_at"))
    )
    was_entered = F.col("booking_on").isNull() | (
        F.col("booking_on") <= F.col("run_at")
    )
    return join_bookings_to_tasks(portal, plan_tasks(runs)).filter(was_entered)


def check_run_completeness(extract_log: DataFrame) -> DataFrame:
    """Flag whether each run is `complete` and ready for reporting, and list its `failed_tasks`."""
    failed_tasks = F.sort_array(
        F.collect_set(F.when(~F.col("success"), F.col("task_no")))
    )
    return extract_log.groupBy(*RUN_KEY).agg(
        F.size(F.collect_set("task_no")).alias("task_count"),
        F.bool_and("success").alias("complete"),
        F.array_join(failed_tasks.cast("array<string>"), ",").alias("failed_tasks"),
    )


def build_manifests(extract_log: DataFrame) -> DataFrame:
    """Build the JSON manifest `body` for each complete run."""
    tasks = F.sort_array(F.collect_set(F.struct("task_no", "file_path", "file_date")))
    body = F.struct(
        F.transform("tasks", lambda task: task.dropFields("task_no")).alias("files"),
        F.lit(True).alias("is_full_month"),
        periods.format_local_timestamp(F.col("run_at")).alias("run_date"),
        F.lit(DOWNLOADED_BY).alias("downloaded_by"),
        F.size("tasks").alias("task_count"),
    )
    return (
        extract_log.groupBy(*RUN_KEY)
        .agg(F.bool_and("success").alias("complete"), tasks.alias("tasks"))
        .filter("complete")
        .select(*RUN_KEY, F.to_json(body).alias("body"))
    )


def explode_manifest_files(manifests: DataFrame) -> DataFrame:
    """Explode `build_manifests` output into one row per file, with the other manifest fields."""
    return (
        manifests.select(
            *RUN_KEY, F.from_json("body", _MANIFEST_BODY_SCHEMA).alias("body")
        )
        .select("*", F.posexplode("body.files").alias("position", "file"))
        .select(*RUN_KEY, (F.col("position") + 1).alias("entry_no"), "file.*", "body.*")
        .drop("files")
    )


def _month_index(date_col: Column | str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def find_run_gaps(extract_log: DataFrame) -> DataFrame:
    """Find date ranges with no complete run between each branch's first and last run."""
    daily_coverage = (
        check_run_completeness(extract_log)
        .groupBy("branch_id", F.to_date("run_at").alias("day"))
        .agg(F.bool_or("complete").alias("covered"))
    )
    branch_window = Window.partitionBy("branch_id").orderBy("day")
    # Gaps and islands: each run day spans up to the next one, and a covered day starts a new group.
    spans = daily_coverage.select(
        "branch_id",
        F.count_if("covered").over(branch_window).alias("stretch"),
        F.date_add("day", F.col("covered").cast("int")).alias("first_day"),
        F.coalesce(F.date_sub(F.lead("day").over(branch_window), 1), "day").alias(
            "last_day"
        ),
    )
    return (
        spans.groupBy("branch_id", "stretch")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .filter("first_day <= last_day")
        .drop("stretch")
        .withColumns(
            {
                "day_count": F.datediff("last_day", "first_day") + 1,
                "close_outs_missed": _month_index("last_day")
                - _month_index(F.date_sub("first_day", 1)),
            }
        )
    )
