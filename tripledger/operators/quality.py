"""Data quality checks for snapshot columns and the manually maintained rule lists."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.bookings import is_cancelled
from tripledger.functions.text import clean, fold
from tripledger.operators.cleaning import clean_rule_cells
from tripledger.operators.rules import LIST_CELLS, Rules
from tripledger.operators.skew import skew_join
from tripledger.operators.spelling import fuzzy_join
from tripledger.schemas import CELLS


def profile_cells(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile each column by month: null, blank, padded and distinct counts, and maximum length."""
    raw = F.col("raw")
    value = F.col("value")
    count = F.col("count")
    conditions = {
        "row_count": F.lit(True),
        "null_rows": raw.isNull(),
        "blank_rows": raw.isNotNull() & (value == ""),
        "padded_rows": (value != "") & (value != raw),
    }
    # Values repeat across snapshots, so pre-aggregate to clean and check each one only once.
    return (
        skew_join(rows, catalog.select("snapshot_id", "file_month"), ["snapshot_id"])
        .unpivot("file_month", list(CELLS), "column_name", "raw")
        .groupBy("file_month", "column_name", "raw")
        .count()
        .withColumn("value", clean("raw"))
        .groupBy("file_month", "column_name")
        .agg(
            *(
                F.sum(F.when(condition, count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count_distinct(F.when(value != "", value)).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def _entries(rules: Rules) -> DataFrame:
    """Return each list's distinct entries with their count (`copies`) and target column (`cell`)."""
    rule_lists = (
        getattr(rules, name).select(F.lit(name), F.lit(column), column)
        for name, column in LIST_CELLS.items()
    )
    all_entries = reduce(lambda a, b: a.union(b), rule_lists).toDF(
        "list_name", "cell", "entry"
    )
    return all_entries.groupBy("list_name", "cell", "entry").agg(
        F.count("*").alias("copies")
    )


def _count_spellings(rows: DataFrame) -> DataFrame:
    """Count the rows per distinct `spelling` in the two columns that the rule lists match on."""
    return (
        clean_rule_cells(rows)
        .withColumn("is_live", ~is_cancelled())
        .unpivot(
            ["snapshot_id", "is_live"], ["corporate", "booking_by"], "cell", "spelling"
        )
        .groupBy("cell", "spelling")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_live").alias("live_rows"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
    )


def compute_rule_usage(rows: DataFrame, rules: Rules) -> DataFrame:
    """Count each list entry's matched rows and duplicates, and flag entries in both client lists."""
    usage = _count_spellings(rows).withColumnsRenamed(
        {"spelling": "entry", "row_count": "matched_rows"}
    )
    count_cols = ["copies", "matched_rows", "live_rows"]
    return (
        _entries(rules)
        .withColumn(
            "conflicting", F.count("*").over(Window.partitionBy("cell", "entry")) > 1
        )
        .join(usage, ["cell", "entry"], "left")
        .fillna(0, count_cols)
        .select("list_name", "entry", *count_cols, "last_snapshot_id", "conflicting")
    )


def find_near_misses(rows: DataFrame, rules: Rules, max_distance: int = 2) -> DataFrame:
    """Find unlisted spellings within `max_distance` edits of a list entry after normalization."""
    entries = _entries(rules)
    listed = entries.select("list_name", F.col("entry").alias("spelling"))
    fuzzy_matches = fuzzy_join(
        _count_spellings(rows).withColumn("text", fold("spelling")),
        entries.withColumn("target", fold("entry")),
        max_distance,
        within=["cell"],
    )
    return (
        fuzzy_matches.select("list_name", "entry", "spelling", "distance", "row_count")
        .distinct()
        .join(listed, ["list_name", "spelling"], "left_anti")
        .select("list_name", "entry", "spelling", "distance", "row_count")
    )


def extend_rules(rules: Rules, additions: DataFrame) -> Rules:
    """Return new rules with each `spelling` in `additions` appended to the list in `list_name`."""

    def extend_list(name: str, column: str) -> DataFrame:
        spellings = additions.filter(F.col("list_name") == name).select("spelling")
        return getattr(rules, name).select(column).union(spellings)

    return Rules(
        **{name: extend_list(name, column) for name, column in LIST_CELLS.items()}
    )
