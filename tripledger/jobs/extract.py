"""Extract step: land each branch's monthly windows as workbooks and publish their manifests."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions import periods
from tripledger.jobs.handover import Handover, open_handover
from tripledger.jobs.steps import StrayFiles, log_failures, together
from tripledger.operators.extracts import (
    build_manifests,
    check_run_completeness,
    plan_tasks,
)
from tripledger.operators.skew import number_sorted
from tripledger.schemas import CELL_HEADERS, CELLS, TABLE_SCHEMAS, TIME_CELLS
from tripledger.sources.files import (
    PART_PATTERN,
    SourceFolder,
    check_reachable,
    task_uri,
    list_visible_files,
)
from tripledger.sources.folders import make_folder, temporary_table
from tripledger.sources.manifests import read_manifests, write_manifests
from tripledger.sources.stored import BatchTable
from tripledger.sources.workbooks import (
    PART_FIELDS,
    parse_landing_paths,
    landing_path,
    workbook_parts,
    write_workbooks,
)

DEFAULT_RUN_TIME = time(9)

_WINDOW_KEY = ["branch_id", "from_date"]
_TASK_FIELDS = (
    "from_date date, to_date date, fiscal_year string, file_name string, row_count bigint, "
    "error string"
)
_RUN_FIELDS = "branch_id bigint, run_at timestamp_ntz, task_count int, complete boolean, failed_tasks string"


class ExtractRun:
    """A single extract run across all branches.

    The date and time identify the run: reusing both is a retry, while a later time starts a
    second run for that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        run_date: date,
        run_time: time = DEFAULT_RUN_TIME,
    ):
        self.spark = spark
        self.folder = output_dir
        self.run_at = datetime.combine(run_date, run_time.replace(microsecond=0))
        self.run_id = int(self.run_at.strftime("%Y%m%d%H%M%S"))
        log_schema = f"{TABLE_SCHEMAS['extract_log']}, {_TASK_FIELDS}"
        self._log = BatchTable(spark, f"{output_dir}/extract_log", log_schema)
        self._outcomes = BatchTable(spark, f"{output_dir}/extract_runs", _RUN_FIELDS)
        part_schema = (
            f"branch_id bigint, run_at timestamp_ntz, task_no int, {PART_FIELDS}"
        )
        self._parts = BatchTable(spark, f"{output_dir}/extract_parts", part_schema)

    @property
    def months(self) -> list[date]:
        """The months to extract: the run's month and, on the 1st, the previous month."""
        days = self.run_at.date() - timedelta(days=1), self.run_at.date()
        return sorted({day.replace(day=1) for day in days})

    def land(self, portal_bookings: DataFrame) -> None:
        """Write the workbooks, log every task and write manifests for branches with no failures."""
        check_reachable(self.spark, self.folder)
        if not self._log.has(self.run_id):
            with temporary_table(self._in_windows(portal_bookings)) as staged_bookings:
                self._log.append(
                    self._download(portal_bookings, staged_bookings), self.run_id
                )
        tasks = self.tasks()
        parts = tasks.filter("success").select(
            "*", F.inline(workbook_parts(F.col("file_path")))
        )
        together(
            self.spark,
            lambda: write_manifests(build_manifests(tasks), self.folder),
            lambda: self._parts.append(parts, self.run_id),
        )
        self._record_outcomes(tasks)

    def parts(self) -> DataFrame:
        """Return each file the run landed, with its relative path and row count."""
        return self._parts.read([self.run_id])

    def tasks(self) -> DataFrame:
        """Return the run log, one row per branch and task. Paths are relative to `self.folder`."""
        return self._log.read([self.run_id])

    def outcomes(self) -> DataFrame:
        """Return each branch's outcome: whether its run is `complete`, and any `failed_tasks`."""
        return self._outcomes.read([self.run_id])

    def handover(self, mirror_only: bool = False) -> Handover:
        """Read the run's manifests and workbooks back from storage."""
        if not self._outcomes.has(self.run_id):
            raise FileNotFoundError(
                f"{self.folder} holds no finished download of {self.run_at}"
            )
        landing_dir = f"{self.folder}/landing/{self.run_id}"
        make_folder(self.spark, landing_dir)
        manifests = read_manifests(
            self.spark, self.folder, self.run_at.date().isoformat()
        )
        workbooks = parse_landing_paths(
            list_visible_files(self.spark, landing_dir, levels=2)
        )
        StrayFiles(self.spark, self.folder).record(manifests, workbooks)
        run_manifests = manifests.filter(F.col("manifest_id") == self.run_id)
        valid_dfs = (
            df.filter("stray_reason IS NULL") for df in (run_manifests, workbooks)
        )
        source = SourceFolder(task_uri(self.spark, landing_dir))
        return open_handover(
            *(df.drop("path") for df in valid_dfs), mirror_only, source
        )

    def _record_outcomes(self, tasks: DataFrame) -> None:
        self._outcomes.append(check_run_completeness(tasks), self.run_id)
        failed_branches = (
            self.outcomes().filter("NOT complete").select("branch_id", "failed_tasks")
        )
        log_failures(failed_branches, "downloads", self._outcomes.path)

    def _in_windows(self, portal_bookings: DataFrame) -> DataFrame:
        run_date = F.lit(self.run_at.date())
        pickup_time = F.col("cab_required_on")
        start = periods.first_extract_month(run_date)
        end = F.last_day(run_date) + 1
        window_bookings = portal_bookings.filter(
            (pickup_time >= start) & (pickup_time < end)
        )
        return window_bookings.withColumn("from_date", periods.month_start(pickup_time))

    def _download(
        self, portal_bookings: DataFrame, staged_bookings: DataFrame
    ) -> DataFrame:
        """Write `staged_bookings` to workbooks and return the task log.

        `portal_bookings` is used only to list the branches.
        """
        workbooks = self._planned_books(portal_bookings, staged_bookings)
        cells = [
            periods.format_local_timestamp(F.col(c)) if c in TIME_CELLS else F.col(c)
            for c in CELLS
        ]
        rows = number_sorted(staged_bookings, _WINDOW_KEY, "booking_id", "line_no")
        rows = rows.withColumn("cells", F.array(*cells))
        write_results = write_workbooks(
            workbooks, rows, _WINDOW_KEY, self.folder, keep_going=True
        )
        errors = write_results.groupBy(
            F.regexp_replace("path", PART_PATTERN, "").alias("path")
        ).agg(F.min("error").alias("error"))
        return workbooks.join(errors, "path").withColumns(
            {
                "run_at": F.lit(self.run_at.isoformat()).cast("timestamp_ntz"),
                "success": F.col("error").isNull(),
                "file_path": F.when(F.col("error").isNull(), F.col("path")).otherwise(
                    ""
                ),
                "file_date": F.col("from_date").cast("string"),
            }
        )

    def _planned_books(
        self, portal_bookings: DataFrame, staged_bookings: DataFrame
    ) -> DataFrame:
        branches = portal_bookings.select("branch_id").distinct()
        row_counts = staged_bookings.groupBy(*_WINDOW_KEY).agg(
            F.count("*").alias("row_count")
        )
        return (
            plan_tasks(branches.withColumn("run_date", F.lit(self.run_at.date())))
            .join(row_counts, _WINDOW_KEY, "left")
            .fillna(0, ["row_count"])
            .withColumn("workbook_id", F.col("task_no") + self.run_id * 10)
            .withColumns(
                {
                    "path": landing_path(F.lit(self.run_id), "file_name"),
                    "sheet_name": F.lit("Bookings"),
                    "headers": F.lit(list(CELL_HEADERS.values())),
                }
            )
        )
