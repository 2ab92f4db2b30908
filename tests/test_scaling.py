"""Tests that query plans scale to large and skewed data."""

import contextlib
import io
import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from tests.support.tables import assert_rows_equal
from tests.support.work import recorded
from tripledger.operators import rules
from tripledger.operators.catalog import id_range_filter
from tripledger.operators.identities import (
    find_close_pickup_pairs,
    resolve_traveller_identities,
)
from tripledger.operators.skew import skew_join, number_rows, number_sorted
from tripledger.plans import audits, billing, downloads, reports, runs, snapshots
from tripledger.plans.inputs import Inputs
from tripledger.streaming.following import StreamJob

# These settings make Spark plan small tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def large(spark):
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def wide(spark):
    """Return a session with 16 shuffle partitions, no auto-broadcast and default skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        audits.cancelled_after_report,
        audits.filter_funnel,
        audits.missed_bookings,
        audits.row_outcomes,
        audits.rule_near_misses,
        billing.double_bookings,
        billing.payment_mode_outliers,
        downloads.extract_plan,
        downloads.period_extract,
        reports.route_counts,
        reports.unseen_bookings,
        snapshots.status_transitions,
    ],
)
def test_plan_has_no_cross_join_python_udf_single_partition_or_forced_broadcast(
    large, awkward, query
):
    forbidden_pattern = (
        "Cartesian|NestedLoop|Python|Arrow|Pandas|SinglePartition|Broadcast"
    )
    assert not re.findall(forbidden_pattern, get_query_plan(query(large, awkward)))


def test_rule_list_over_inline_limit_uses_equi_join(large, awkward, monkeypatch):
    monkeypatch.setattr(rules, "MAX_INLINE_ENTRIES", 1)
    assert not re.findall(
        "Cartesian|Broadcast", get_query_plan(audits.row_outcomes(large, awkward))
    )


def test_filter_funnel_prunes_unused_columns(spark, awkward):
    scans = re.findall(
        "ReadSchema: .*",
        get_query_plan(audits.filter_funnel(spark, awkward), "formatted"),
    )
    assert scans and not any("traveller" in scan for scan in scans)


def test_snapshot_id_filter_is_pushed_down(spark, awkward):
    inputs = Inputs(spark, awkward)
    filtered_df = inputs.rows.where(
        id_range_filter(inputs.catalog.where("snapshot_id > 40"))
    )
    assert re.search(
        "PushedFilters: .*GreaterThanOrEqual", get_query_plan(filtered_df, "formatted")
    )


def test_top_corporates_applies_window_limit_before_shuffle(spark, awkward):
    plan = get_query_plan(billing.top_corporates_per_hub(spark, awkward))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(large):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    df = large.range(90_000, numPartitions=8).withColumns(
        {"key": key, "v": F.xxhash64("id")}
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.count("*") == F.max("count"), F.max("v"))
    assert all(row[1] for row in result_df.collect())
    assert "skew=true" in get_query_plan(result_df)


def test_number_rows_distributes_large_group_across_tasks(large):
    df = large.range(-30_000, 30_000).select(
        (F.col("id") >= 29_990).alias("group"), (F.col("id") * 10).alias("position")
    )
    numbered_df = number_rows(df, ["group"], "position", "line_no")
    offset = F.col("line_no") - F.col("position") / 10
    with_task_df = numbered_df.withColumn("task", F.spark_partition_id())
    grouped = with_task_df.groupBy("group", offset.cast("int"))
    expected = [(False, 30_001, True), (True, -29_989, False)]
    assert_rows_equal(grouped.agg(F.count_distinct("task") > 3), expected)


def test_duplicates_of_same_booking_are_not_compared(large):
    duplicate_count = 200_000
    portal_df = large.range(duplicate_count + 1).selectExpr(
        "id AS booking_id",
        "if(id = 0, 'other', 'same') AS booking_no",
        *(
            f"if(id < 0, '', 'x') AS {column}"
            for column in ("corporate", "traveller", "status")
        ),
        "make_timestamp_ntz(2024, 5, 1, 9, id DIV 60 % 60, id % 60) AS cab_required_on",
    )
    assert find_close_pickup_pairs(portal_df).count() == duplicate_count


def test_pairs_for_skewed_traveller_are_distributed_across_tasks(wide):
    portal_df = wide.range(600).selectExpr(
        "id AS booking_id",
        "string(id) AS booking_no",
        *(f"'x' AS {column}" for column in ("corporate", "traveller", "status")),
        "make_timestamp_ntz(2024, 5, 1, 9, 0, id % 60) AS cab_required_on",
    )
    with recorded(wide) as metrics:
        pair_count = find_close_pickup_pairs(portal_df).count()
    assert pair_count == 600 * 599 // 2 and metrics.largest_task() < pair_count / 5


def test_number_sorted_distributes_sparse_ids_across_tasks(wide):
    df = wide.range(60_000).selectExpr(
        "id >= 59990 AS group", "id * 1000003 AS booking_id", "id"
    )
    with recorded(wide) as metrics:
        numbered_df = number_sorted(df, ["group"], "booking_id", "line_no")
        offsets_df = numbered_df.groupBy(
            "group", F.col("line_no") - F.col("id")
        ).count()
        assert_rows_equal(offsets_df, [(False, 1, 59_990), (True, -59_989, 10)])
    assert metrics.largest_task() < 60_000 / 3


def test_identity_resolution_distributes_skewed_contact_and_group_across_tasks(wide):
    portal_df = wide.range(30_000).selectExpr(
        "id AS booking_id",
        "'Ann' AS traveller",
        "if(id % 2 = 0, '555 010 0199', '') AS mobile",
        "if(id < 20000, (id DIV 2) || '@x.test', '') AS email",
    )
    with recorded(wide) as metrics:
        group_sizes_df = (
            resolve_traveller_identities(portal_df).groupBy("group_size").count()
        )
        assert_rows_equal(group_sizes_df, [(25_000, 25_000), (1, 5_000)])
    assert metrics.largest_task() < 30_000 / 4


@pytest.mark.parametrize(
    ("query", "table", "column", "scans"),
    [
        (reports.btc_report, "booking_rows", "", 2),
        (reports.non_btc_report, "booking_rows", "", 2),
        (reports.key_account_report, "booking_rows", "", 2),
        (partial(snapshots.booking_state_upsert, loads=3), "booking_rows", "", 3),
        (runs.daily_booking_run, "portal_bookings", "cab_required_on", 1),
    ],
)
def test_large_tables_have_no_redundant_scans(
    spark, awkward, query, table, column, scans
):
    with recorded(spark) as metrics:
        query(spark, awkward).collect()
    assert metrics.scans(table, column) == scans


def test_change_feed_shuffles_payload_columns_once(wide, awkward):
    def has_payload_columns(node):
        while re.match("Exchange|WholeStage|Input|Filter|Columnar", node["nodeName"]):
            (node,) = node["children"]
        return re.search(r"[ ,]traveller#\d+,", node["simpleString"])

    with recorded(wide) as metrics:
        snapshots.snapshot_changes(wide, awkward)
    assert len(list(filter(has_payload_columns, metrics.nodes("Exchange")))) == 1
    assert not list(metrics.nodes("SortAggregate"))


def test_micro_batches_keep_adaptive_execution(spark, output):
    class PlanCaptureJob(StreamJob):
        def source(self):
            return self.spark.readStream.schema("id bigint").parquet(
                f"{output}/numbers"
            )

        def take(self, batch_df, micro_batch):
            plans.append(get_query_plan(batch_df.groupBy("id").count()))

    plans, job = [], PlanCaptureJob(spark, output)
    spark.range(1).write.parquet(f"{output}/numbers")
    job.start().awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
