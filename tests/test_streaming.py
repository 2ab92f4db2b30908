"""Streaming jobs across stops in the middle of a micro-batch, repeats and late arrivals."""

import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support.awkward import generate_edge_case_tables
from tests.support.faults import stopped_before
from tests.support.tables import (
    create_arrow_table,
    assert_rows_equal,
    to_multiset,
    write_tables,
)
from tests.support.workbook_xml import build_xlsx, build_rows_xml
from tripledger.plans import streams
from tripledger.streaming.arrivals import ArrivalStream
from tripledger.streaming.gate import RunOutcomeStream
from tripledger.streaming.intake import IntakeStream
from tripledger.streaming.landing import LandingStream
from tripledger.streaming.mirror import MirrorStream


@pytest.fixture
def inputs(tmp_path):
    """A folder of tables that grow by files."""
    return str(tmp_path / "input tables")


def write_input_file(job, table, records):
    file = Path(job.tables, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table, records), file.with_name(".partial"))
    return file.with_name(".partial").rename(file)


def run(job):
    job.start().awaitTermination()


def run_with_interruption(job, table):
    with stopped_before(table):
        run(job)
    run(job)


@pytest.mark.parametrize("table", ["daily_counts", "seen"])
def test_intake(spark, inputs, output, table):
    job = IntakeStream(spark, inputs, output)
    booking = {
        "branch_id": 1,
        "hub": "North",
        "booking_on": datetime(2024, 5, 1, 23, 59),
    }
    late = {"booking_on": datetime(2020, 1, 1), "payment_mode": "btc"}
    variants = [{}, {"booking_on": None}, {"hub": " North"}, {"branch_id": 2}, late]
    bookings = [
        booking | own | {"booking_id": at} for at, own in enumerate(variants, start=1)
    ]
    write_input_file(job, "portal_bookings", bookings[:2])
    run_with_interruption(job, table)
    write_input_file(job, "portal_bookings", bookings)
    run_with_interruption(job, table)

    expected = [
        ("North", date(2024, 5, 1), 2, 0, 1),
        ("North", date(2020, 1, 1), 1, 1, 0),
    ]
    assert_rows_equal(job.daily_counts.current(), expected)
    assert_rows_equal(job.quarantine.read().select("booking_id"), [(2,)])


def test_gate_waits_for_a_task_however_old_its_file(spark, inputs, output):
    job = RunOutcomeStream(spark, inputs, output)
    task = {
        "branch_id": 1,
        "run_at": datetime(2024, 6, 1, 9),
        "task_no": 2,
        "success": True,
    }
    write_input_file(job, "extract_log", [task, task])
    run(job)
    assert_rows_equal(
        job.outcomes.current().drop("branch_id", "run_at"), [(2, 1, 0, "waiting")]
    )

    os.utime(
        write_input_file(job, "extract_log", [task, task | {"task_no": 1}]), (1e9, 1e9)
    )
    run_with_interruption(job, "run_outcomes")
    assert_rows_equal(
        job.outcomes.current().drop("branch_id", "run_at"), [(2, 2, 0, "released")]
    )


def test_any_rewritten_file_is_read_again_but_a_table_that_only_grew_is_not(
    spark, inputs, output
):
    job = RunOutcomeStream(spark, inputs, output)
    task = {
        "branch_id": 1,
        "run_at": datetime(2024, 6, 1, 9),
        "task_no": 2,
        "success": True,
    }
    write_input_file(job, "extract_log", [task])
    first = job.checkpoint()
    run(job)
    younger = write_input_file(job, "extract_log", [task])
    run(job)
    assert job.checkpoint() == first

    write_input_file(job, "extract_log", [task, task | {"task_no": 1}]).replace(younger)
    run(job)
    assert_rows_equal(
        job.outcomes.current().drop("branch_id", "run_at"), [(2, 2, 0, "released")]
    )


def test_a_waiting_manifest_is_released_once(spark, inputs, output):
    job = ArrivalStream(spark, inputs, output)
    body = json.dumps({"file_paths": ["a", "b", "a"], "run_date": None})
    manifest = {
        "manifest_id": 5,
        "branch_id": 1,
        "run_date": date(2024, 6, 1),
        "body": body,
    }
    write_input_file(
        job, "workbook_files", [{"workbook_id": 1, "branch_id": 1, "file_path": "b"}]
    )
    write_input_file(
        job, "workbook_files", [{"workbook_id": 2, "branch_id": 2, "file_path": "a"}]
    )
    write_input_file(job, "manifest_files", [manifest, manifest])
    run(job)
    assert_rows_equal(
        job.status.current().drop("awaited"), [(5, 1, "waiting", 3, 1, "a")]
    )

    write_input_file(
        job, "workbook_files", [{"workbook_id": 5, "branch_id": 1, "file_path": "a"}]
    )
    run_with_interruption(job, "manifest_status")
    write_input_file(job, "manifest_files", [manifest])
    run(job)
    assert_rows_equal(
        job.status.current().drop("awaited"), [(5, 1, "ready", 3, 3, None)]
    )
    assert_rows_equal(job.released.read(), [(5, 1)])


def test_mirror_takes_only_newer_snapshots_of_the_current_month(spark, inputs, output):
    def line(snapshot_id, branch_id, file_month=date(2024, 6, 1)):
        ids = {"snapshot_id": snapshot_id, "branch_id": branch_id}
        return ids | {"file_month": file_month, "run_date": date(2024, 6, 1)}

    job = MirrorStream(spark, inputs, output)
    write_input_file(
        job, "booking_rows", [{"snapshot_id": n, "row_no": 1} for n in (1, 2, 3, 4, 5)]
    )
    write_input_file(job, "snapshot_files", [line(2, 1), line(3, 2), line(4, 3)])
    run(job)
    older = line(1, 1)
    close_out = line(5, 2, date(2024, 5, 1))
    empty = line(6, 3)
    write_input_file(job, "snapshot_files", [older, close_out, empty])
    run_with_interruption(job, "groups")
    assert_rows_equal(
        job.mirror.read().select("branch_id", "source_id"), [(1, 2), (2, 3)]
    )


def test_a_live_landing_job_loads_each_file_once(spark, inputs, output):
    job = LandingStream(spark, inputs, output)

    def download(workbook_id, content):
        file = Path(job.inbox, f"landing/today/7/{workbook_id}/Same Name (May).xlsx")
        file.parent.mkdir(parents=True)
        file.with_name(".partial").write_bytes(content)
        file.with_name(".partial").rename(file)

    whole = build_xlsx(build_rows_xml([["BookingNo"], ["B1"]]))
    download(1, whole)
    download(2, b"")
    download("no id+%", whole)
    with stopped_before("landed"):
        run(job)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        download(3, whole)
        query.processAllAvailable()
    finally:
        query.stop()

    summary = job.landing.summary().select("workbook_id", "outcome", "row_count")
    assert_rows_equal(
        summary, [(1, "landed", 1), (2, "quarantined", 0), (3, "landed", 1)]
    )
    assert job.landing.quarantined().count() == 1
    (stray,) = job.strays.current().collect()
    assert (
        stray.path.endswith("/7/no id+%/Same Name (May).xlsx")
        and "not at" in stray.reason
    )


def test_empty_downloads_are_also_found_once_spark_compacts_its_list(
    spark, inputs, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    job = LandingStream(session, inputs, output)
    for workbook_id in (1, 2):
        file = Path(inputs, f"landing/today/7/{workbook_id}/R+D 100%.xlsx")
        file.parent.mkdir(parents=True)
        file.touch()
        run(job)
    assert Path(job.checkpoint(), "sources/0/1.compact").exists()
    assert_rows_equal(job.landing.quarantined().select("workbook_id"), [(1,), (2,)])


def test_batches_follow_the_volume_and_a_stopped_one_is_finished_once(
    spark, inputs, output
):
    job = IntakeStream(spark, inputs, output, batch_rows=7)
    booking = {"branch_id": 1, "hub": "North", "booking_on": datetime(2024, 5, 1)}
    write_input_file(
        job, "portal_bookings", [booking | {"booking_id": n} for n in range(20)]
    )
    run_with_interruption(job, "seen")
    run(job)
    assert_rows_equal(
        job.daily_counts.current(), [("North", date(2024, 5, 1), 1, 0, 19)]
    )
    assert job.daily_counts.batches() == [0, 1, 2]

    near = job.accepted.read_near(spark.range(19, 30).toDF("booking_id"))
    assert {Path(file).parent.name for file in near.inputFiles()} == {"batch=2"}


def test_a_live_job_follows_its_table(spark, inputs, output):
    job = RunOutcomeStream(spark, inputs, output)
    task = {"run_at": datetime(2024, 6, 2), "task_no": 1}
    write_input_file(job, "extract_log", [task | {"branch_id": 1, "success": True}])
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        write_input_file(
            job, "extract_log", [task | {"branch_id": 2, "success": False}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes = job.outcomes.current().select("branch_id", "outcome")
    assert_rows_equal(outcomes, [(1, "released"), (2, "failed")])


def test_a_run_on_part_of_the_tables_and_then_on_all_equals_a_fresh_run(
    spark, awkward, tmp_path
):
    whole = generate_edge_case_tables(seed=1)
    growing = (
        "snapshot_files",
        "portal_bookings",
        "extract_log",
        "manifest_files",
        "workbook_files",
    )
    part = whole | {name: whole[name][: len(whole[name]) // 2] for name in growing}

    def in_two_runs(query):
        (folder := tmp_path / query.__name__).mkdir()
        query(spark, write_tables(folder, part), f"{folder}/output")
        return to_multiset(
            query(spark, write_tables(folder, whole), f"{folder}/output").collect()
        )

    queries = [
        query for name, query in vars(streams).items() if name.endswith("_stream")
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        resumed = pool.map(in_two_runs, queries)
        fresh = pool.map(
            lambda query: to_multiset(query(spark, awkward).collect()), queries
        )
    assert len(queries) == 6 and list(resumed) == list(fresh)
